"""Geocoding, name normalization and nearest-neighbour search for places."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.places import has_place
from skytally.operators.lookups import Lookup
from skytally.operators.nearest import find_nearest_sites
from skytally.schemas import COORDINATES, PLACE, STRING
from skytally.sources.scratch import materialize

NEIGHBOUR_KEY = ("neighbour_country", "neighbour_city")


def summarize_lookups(geocodes: DataFrame) -> DataFrame:
    """Return one row per place with its position, if any, and its geocoder lookup counts.

    The position comes from the latest lookup whose best match has both coordinates.
    """
    best_match = F.get("results", 0)
    has_coordinates = (
        best_match["latitude"].isNotNull() & best_match["longitude"].isNotNull()
    )
    response = F.struct(
        "fetched_at", "response_id", *(best_match[c].alias(c) for c in COORDINATES)
    )
    places = (
        geocodes.where(has_place())
        .groupBy(*PLACE)
        .agg(
            F.max(F.when(has_coordinates, response)).alias("latest"),
            F.count("*").alias("lookups"),
            F.count_if(~has_coordinates).alias("failed_lookups"),
        )
    )
    position_columns = ("latest.latitude", "latest.longitude", "latest.response_id")
    return places.select(*PLACE, *position_columns, "lookups", "failed_lookups")


def get_place_positions(geocodes: DataFrame) -> DataFrame:
    """Return the successfully geocoded places and their positions."""
    return summarize_lookups(geocodes).where(F.col("response_id").isNotNull())


def find_unlocated_places(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the places in `requests` that have no position, with their request counts."""
    request_counts = (
        requests.where(has_place()).groupBy(*PLACE).agg(F.count("*").alias("requests"))
    )
    return request_counts.join(positions, list(PLACE), "left_anti")


def _normalize_name(name: str) -> Column:
    """Normalize a name column to Unicode NFC, trim surrounding spaces and lowercase it."""

    # Spark has no built-in Unicode normalization. The UDF is nested so that it is pickled by
    # value and executors do not need this package installed.
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip(" ").str.lower()

    return F.pandas_udf(normalize, STRING)(name)


def find_name_variants(df: DataFrame) -> DataFrame:
    """Map place name variants to their most frequent spelling.

    Variants differ only in case, surrounding spaces or Unicode normalization form.
    """
    spellings = (
        df.where(has_place()).groupBy(*PLACE).agg(F.count("*").alias("row_count"))
    )
    spellings = materialize(
        spellings.withColumn("folded", F.struct(*map(_normalize_name, PLACE)))
    )
    groups = spellings.groupBy("folded").agg(
        F.count("*").alias("spellings"),
        F.min(F.struct(-F.col("row_count"), *PLACE)).alias("usual"),
    )
    return spellings.join(groups.where(F.col("spellings") > 1), "folded").select(
        *PLACE,
        "row_count",
        *(F.col("usual")[name].alias(f"usual_{name}") for name in PLACE),
    )


def with_canonical_names(history: DataFrame, variants: DataFrame) -> DataFrame:
    """Apply the canonical names from `find_name_variants`, leaving unmatched names unchanged."""
    joined = Lookup(variants, PLACE).join(history, "left", salt_by="obs_date")
    canonical_names = {name: F.coalesce(f"usual_{name}", name) for name in PLACE}
    return joined.withColumns(canonical_names).select(history.columns)


def reverse_geocode(
    readings: DataFrame, positions: DataFrame, max_km: float = 25.0
) -> DataFrame:
    """Return the readings that have coordinates but no city, matched to the nearest place.

    Names and `distance_km` are null if no place is within `max_km`. Distance ties, such as between
    spellings of the same city, are broken by the highest lookup count.
    """
    unnamed_readings = (
        readings.where(F.col("city").isNull()).dropna(subset=COORDINATES).drop(*PLACE)
    )
    nearest = find_nearest_sites(
        unnamed_readings,
        positions.select(*PLACE, *COORDINATES, "lookups"),
        count=1,
        max_km=max_km,
        tie_break=[F.desc("lookups"), *PLACE],
    )
    return Lookup(nearest.drop("lookups"), COORDINATES).join(
        unnamed_readings, "left", salt_by="reading_id"
    )


def find_nearest_neighbours(
    positions: DataFrame, count: int = 5, max_km: float = 300.0, min_km: float = 1.0
) -> DataFrame:
    """Pair each place with its nearest neighbours, as `neighbour_country` and `neighbour_city`.

    Places within `min_km` are treated as alternate spellings of the same city and excluded.
    """
    places = materialize(positions.select(*PLACE, *COORDINATES))
    nearest = find_nearest_sites(
        places, as_neighbour(places), count, max_km, NEIGHBOUR_KEY, min_km
    )
    return places.join(nearest, list(COORDINATES)).drop(*COORDINATES)


def as_neighbour(df: DataFrame) -> DataFrame:
    """Rename the place columns to `neighbour_country` and `neighbour_city`."""
    return df.withColumnsRenamed(dict(zip(PLACE, NEIGHBOUR_KEY)))
