"""Outlier detection and percentile ranks for live readings, against history per place and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import exceeds
from skytally.functions.places import has_place
from skytally.operators import distributions
from skytally.operators.anomalies import with_month
from skytally.operators.history import get_usable_rows
from skytally.operators.lookups import Lookup
from skytally.schemas import PLACE, PLACE_MONTH

# Outlier kind -> (daily measure that sets the fence, live measure, sign: +1 upper, -1 lower).
_FENCES = {
    "hot": ("temp_max", "temperature", 1),
    "cold": ("temp_min", "temperature", -1),
    "windy": ("wind_max", "windspeed", 1),
}

# Rank column -> (daily measure that defines the distribution, live measure).
_RANKS = {
    "temperature_rank": ("temp_max", "temperature"),
    "wind_rank": ("wind_max", "windspeed"),
}


def find_quartile_outliers(
    readings: DataFrame, history: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return one row per reading and Tukey fence it falls outside. `readings` may be a stream.

    Each fence lies `iqr_multiplier` interquartile ranges beyond its quartile, which makes it robust
    to spikes in the history.
    """
    measures = {kind: daily_column for kind, (daily_column, _, _) in _FENCES.items()}
    quartiles = distributions.describe(
        _prune_history(readings, history), PLACE_MONTH, measures
    )
    fences, checks = [], []
    for kind, (_, live_column, sign) in _FENCES.items():
        q25 = F.col(f"{kind}_q25")
        q75 = F.col(f"{kind}_q75")
        fences.append(
            ((q75 if sign > 0 else q25) + sign * iqr_multiplier * (q75 - q25)).alias(
                kind
            )
        )
        checks.append(
            F.struct(
                F.lit(kind).alias("outlier_kind"),
                F.col(live_column).alias("observed_value"),
                F.col(kind).alias("fence"),
                exceeds(sign * F.col(live_column), sign * F.col(kind)).alias("passed"),
            )
        )
    lookup = Lookup(quartiles.select(*PLACE_MONTH, *fences), PLACE_MONTH)
    return (
        lookup.join(with_month(readings), salt_by="reading_id")
        .select("reading_id", *PLACE, F.inline(F.array(*checks)))
        .where("passed")
        .select("reading_id", "outlier_kind", *PLACE, "observed_value", "fence")
    )


def compute_percentile_ranks(readings: DataFrame, history: DataFrame) -> DataFrame:
    """For each reading with history, compute the fraction of daily maxima at or below its values.

    Only distinct live values are ranked, by sorting them together with the historical value counts.
    The ranks are then joined back, so readings are never joined directly to history rows.
    """
    ranked = with_month(readings).where(has_place() & F.col("month").isNotNull())
    rank_lookup = Lookup(
        _rank_distinct_values(ranked, history), [*PLACE_MONTH, "measure", "value"]
    )
    for name, (_, live_column) in _RANKS.items():
        keyed_readings = ranked.withColumns(
            {"measure": F.lit(name), "value": _null_as_nan(live_column)}
        )
        ranked = rank_lookup.join(keyed_readings).withColumnRenamed("rank", name)
    return ranked.select("reading_id", *_RANKS)


def _prune_history(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Return usable history, pruned to the readings' places and months if they can be broadcast."""
    usable_rows = get_usable_rows(history)
    if readings.isStreaming:
        return usable_rows
    reading_keys = Lookup(
        with_month(readings).select(*PLACE_MONTH).distinct(), PLACE_MONTH
    )
    return reading_keys.join(usable_rows) if reading_keys.is_small else usable_rows


def _null_as_nan(column: str) -> Column:
    """Replace null with NaN, which equals itself in joins and sorts after all numbers."""
    return F.coalesce(column, F.lit(float("nan")))


def _rank_distinct_values(readings: DataFrame, history: DataFrame) -> DataFrame:
    def unpivot_measures(df: DataFrame, is_live: bool) -> DataFrame:
        measures = {
            name: _null_as_nan(columns[is_live]) for name, columns in _RANKS.items()
        }
        return df.select(
            *PLACE_MONTH,
            distributions.explode_measures(measures),
            F.lit(is_live).alias("is_live"),
        )

    counts = (
        unpivot_measures(_prune_history(readings, history), is_live=False)
        .unionByName(unpivot_measures(readings, is_live=True))
        .groupBy(*PLACE_MONTH, "measure", "value")
        .agg(
            F.count_if(~F.col("is_live")).alias("copies"),
            F.bool_or("is_live").alias("is_asked"),
        )
    )
    ordered_window = Window.partitionBy(*PLACE_MONTH, "measure").orderBy("value")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_number = ~F.isnan("value")
    frequency = F.when(is_number, F.col("copies"))
    rank = F.try_divide(
        F.sum(frequency).over(cumulative_window), F.sum(frequency).over(group_window)
    )
    return (
        counts.withColumns(
            {
                "rank": F.when(is_number, rank),
                "history_rows": F.sum("copies").over(group_window),
            }
        )
        .where(F.col("is_asked") & (F.col("history_rows") > 0))
        .select(*PLACE_MONTH, "measure", "value", "rank")
    )
