"""Sketch-based estimates that use bounded memory per group and merge across tasks and periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import SECONDS_PER_HOUR, seconds_between, utc_date
from skytally.operators.history import get_usable_rows
from skytally.schemas import (
    BINARY,
    COORDINATES,
    INT,
    LONG,
    PLACE_MONTH,
    STRING,
    build_schema,
)

# Sketch sizes and their estimation errors.
QUARTILE_ACCURACY = 20_000  # at most 0.005% rank error
LAG_ACCURACY = 5_000  # at most 0.02% rank error
KLL_SIZE = 1_024  # about 0.3% rank error
HLL_LOG_SIZE = 14  # about 0.8% distinct count error

_MEASURES = {"temp": "temp_max", "wind": "wind_max"}

YEAR_SUMMARY_SCHEMA = build_schema(
    country=STRING,
    year=INT,
    temp_count=LONG,
    wind_count=LONG,
    temp_sketch=BINARY,
    wind_sketch=BINARY,
)


def _approx_quantiles(
    column: str, prefix: str, probabilities: dict[str, float], accuracy: int
) -> list[Column]:
    """Return aggregates for several approximate quantiles, which Spark computes from one sketch."""
    estimates = F.percentile_approx(column, list(probabilities.values()), accuracy)
    return [
        estimates[i].alias(f"{prefix}_{name}") for i, name in enumerate(probabilities)
    ]


def _non_null_counts() -> list[Column]:
    return [
        F.count(column).alias(f"{prefix}_count") for prefix, column in _MEASURES.items()
    ]


def estimate_profile_quartiles(
    history: DataFrame, accuracy: int = QUARTILE_ACCURACY
) -> DataFrame:
    """Estimate the quartiles of the daily maxima per place and calendar month."""
    probabilities = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    quartiles = (
        q
        for prefix, column in _MEASURES.items()
        for q in _approx_quantiles(column, prefix, probabilities, accuracy)
    )
    return (
        get_usable_rows(history)
        .groupBy(*PLACE_MONTH)
        .agg(*_non_null_counts(), *quartiles)
    )


def build_yearly_sketches(history: DataFrame) -> DataFrame:
    """Build mergeable KLL quantile sketches of the daily maxima per country and year."""
    sketches = (
        F.kll_sketch_agg_double(column, KLL_SIZE).alias(f"{prefix}_sketch")
        for prefix, column in _MEASURES.items()
    )
    return (
        get_usable_rows(history)
        .groupBy("country", "year")
        .agg(*_non_null_counts(), *sketches)
    )


def estimate_quantiles_from_sketches(yearly_sketches: DataFrame) -> DataFrame:
    """Estimate quantiles per country and year, per country and globally from `build_yearly_sketches`."""
    count_columns = [f"{prefix}_count" for prefix in _MEASURES]
    sketch_columns = [f"{prefix}_sketch" for prefix in _MEASURES]
    merged_sketches = yearly_sketches.rollup("country", "year").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        *(
            F.kll_merge_agg_double(name, KLL_SIZE).alias(name)
            for name in sketch_columns
        ),
    )
    quantiles = (
        F.when(
            F.col(f"{prefix}_count") > 0,
            F.kll_sketch_get_quantile_double(
                f"{prefix}_sketch", F.lit(percentile / 100)
            ),
        ).alias(f"{prefix}_p{percentile:02}")
        for prefix in _MEASURES
        for percentile in (5, 50, 95)
    )
    return merged_sketches.select("country", "year", *count_columns, *quantiles)


def estimate_active_sites(readings: DataFrame) -> DataFrame:
    """Estimate distinct site and observation counts per arrival date and overall."""
    distinct_keys = {"sites": COORDINATES, "observations": (*COORDINATES, "event_time")}
    daily_sketches = (
        readings.dropna(subset=distinct_keys["observations"])
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.hll_sketch_agg(F.xxhash64(*columns), HLL_LOG_SIZE).alias(name)
                for name, columns in distinct_keys.items()
            ),
        )
    )
    return daily_sketches.rollup("arrival_date").agg(
        F.sum("reading_count").alias("reading_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ),
    )


def estimate_arrival_lag(
    readings: DataFrame, accuracy: int = LAG_ACCURACY
) -> DataFrame:
    """Summarize the lag in seconds between event time and arrival time per country."""
    lags = readings.where(F.col("event_time").isNotNull()).select(
        "country", seconds_between("event_time", "arrived_at").alias("lag")
    )
    return lags.groupBy("country").agg(
        F.count("*").alias("reading_count"),
        F.count_if(F.col("lag") > SECONDS_PER_HOUR).alias("over_one_hour"),
        F.max("lag").alias("lag_max"),
        *_approx_quantiles(
            "lag", "lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, accuracy
        ),
    )
