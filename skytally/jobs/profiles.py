"""Write, validate and enrich the seasonal profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skytally import schemas
from skytally.operators import profiles
from skytally.operators.estimates import estimate_missing_months
from skytally.operators.history import deduplicate
from skytally.operators.places import find_name_variants, with_canonical_names
from skytally.operators.repairs import repair
from skytally.schemas import INT, LONG, PLACE, PLACE_KEY, build_schema
from skytally.sources import layouts
from skytally.sources.layouts import TableLayout, profile_layout
from skytally.sources.scratch import materialize, materialize_with_metric
from skytally.sources.versioned import VersionedTable

INCOMPLETE_PLACES_LAYOUT = TableLayout(
    build_schema(PLACE_KEY, nb_months=LONG, missing_months=ArrayType(INT)), "json"
)


def _replace(df: DataFrame, path: str, layout: TableLayout) -> VersionedTable:
    table = VersionedTable(df.sparkSession, path, layout)
    table.replace(df)
    return table


def write_profile(
    history: DataFrame, path: str, by_place: bool = True
) -> VersionedTable:
    """Rebuild the stored profile from `history`, as JSON if `by_place`, otherwise as Parquet."""
    layout = profile_layout(schemas.PROFILE, by_place)
    return _replace(profiles.build_seasonal_profile(history), path, layout)


def write_detection_profile(profile: DataFrame, path: str) -> VersionedTable:
    """Write valid profile rows with only the anomaly detection columns. Requires `wind_std`."""
    return _replace(
        profiles.filter_valid_rows(profile), path, layouts.DETECTION_PROFILE
    )


def write_incomplete_report(profile: DataFrame, path: str) -> VersionedTable:
    """Overwrite the report of places with missing months. These places remain in the profile."""
    return _replace(
        profiles.find_incomplete_places(profile), path, INCOMPLETE_PLACES_LAYOUT
    )


def write_enriched_profile(
    profile: DataFrame,
    path: str,
    history: DataFrame | None = None,
    by_place: bool = True,
) -> VersionedTable:
    """Overwrite the enriched table with valid `profile` rows and their dispersion statistics.

    If `history` is provided, the statistics are computed from daily values, as the wind rule
    requires. Otherwise, they are computed from the profile rows.
    """
    if history is None:
        enriched = profiles.enrich_with_profile_stats(profile)
    else:
        enriched = profiles.enrich_with_daily_stats(profile, history)
    return _replace(enriched, path, profile_layout(schemas.ENRICHED_PROFILE, by_place))


def enriched_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the enriched profile table, stored as JSON partitioned by place."""
    return VersionedTable(
        spark, path, profile_layout(schemas.ENRICHED_PROFILE, by_place=True)
    )


def rebuild_cleaned_profile(
    table: VersionedTable, history: DataFrame, readings: DataFrame
) -> DataFrame:
    """Rebuild an enriched profile from repaired history with canonical names; return the diff.

    Name variants are counted across `history` and `readings`. If this run wrote the previous
    version, it is deleted so that any reader of the directory sees only the new rows.
    """
    variants = find_name_variants(history.select(*PLACE).union(readings.select(*PLACE)))
    repaired = repair(with_canonical_names(history, variants), keep_month_key=True)
    days, row_count = materialize_with_metric(deduplicate(repaired), F.count("*"))
    old_profile = table.read()
    table.replace(
        profiles.enrich_with_daily_stats(
            profiles.build_seasonal_profile(days), days, row_count
        )
    )
    changes = materialize(profiles.diff_profiles(old_profile, table.read()))
    table.versions.discard_own_obsolete(keep=1)
    return changes


def write_estimates(
    history: DataFrame, positions: DataFrame, path: str
) -> VersionedTable:
    """Overwrite the estimates for months with no history, in a format `read_profile` can read."""
    estimates = estimate_missing_months(history, positions)
    return _replace(estimates, path, TableLayout(estimates.schema))
