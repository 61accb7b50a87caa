"""Per-location model of usual weather by time of day, used to compute anomaly scores for readings.

For each location and three-hour block, temperature and wind follow a bivariate normal distribution.
Temperature is deseasonalized using the daily history, and wind is square-root transformed to reduce
its skew. Directions and hours follow their empirical frequencies. The score is the negative
log-likelihood of a reading relative to the most likely one: 0 is the most typical, and 10 is about
20,000 times less likely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import clamp, total
from skytally.functions.places import has_place
from skytally.functions.times import utc_date, utc_hour
from skytally.functions.weather import (
    COMPASS_SECTORS,
    compass_sector,
    null_if_out_of_range,
)
from skytally.operators.climate import fit_seasonal_curves, seasonal_component
from skytally.operators.lookups import Lookup
from skytally.operators.readings import drop_missing_place_or_time
from skytally.operators.repairs import POSSIBLE_TEMPERATURE, POSSIBLE_WIND
from skytally.schemas import INT, NUMBER, PLACE, PLACE_KEY, build_schema
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import materialize
from skytally.sources.versioned import VersionLog

_BLOCK_HOURS = 3
_BLOCKS = 24 // _BLOCK_HOURS
# Directions outside 0 to 360 degrees go into an extra sector, scored by its observed frequency.
_UNKNOWN_SECTOR = COMPASS_SECTORS
# Block statistics are shrunk towards the all-day average, weighted as this many readings.
_PRIOR_SAMPLE_SIZE = 20
# Training excludes values more than this many interquartile ranges beyond a quartile.
_FENCE_MULTIPLIER = 3.0
# Lower bounds on the spread, so that a stuck sensor does not make every change look extreme.
_MIN_SPREAD = {"temp": 1.0, "wind": 0.25}
_MAX_CORRELATION = 0.9

_SEASONAL_COLUMNS = ("cos_weight", "sin_weight")
_BLOCK_STAT_COLUMNS = (
    "temp_mean",
    "temp_std",
    "wind_mean",
    "wind_std",
    "correlation",
    "hour_surprise",
)
_BLOCK_TABLE = TableLayout(
    build_schema(
        PLACE_KEY,
        block=INT,
        **dict.fromkeys(_SEASONAL_COLUMNS + _BLOCK_STAT_COLUMNS, NUMBER),
    )
)
_SECTOR_TABLE = TableLayout(
    build_schema(PLACE_KEY, sector=INT, direction_surprise=NUMBER)
)


class UsualConditionsModel:
    """Versioned anomaly scoring model stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionLog(spark, path)

    def train(self, readings: DataFrame, history: DataFrame) -> None:
        """Fit the model, excluding each measure's extreme outliers, and publish a new version."""
        seasonal_lookup = Lookup(
            fit_seasonal_curves(history).select(*PLACE, *_SEASONAL_COLUMNS), PLACE
        )
        range_checked_cols = {
            "temperature": null_if_out_of_range("temperature", POSSIBLE_TEMPERATURE),
            "windspeed": null_if_out_of_range("windspeed", POSSIBLE_WIND),
        }
        training_data = _with_block_and_sector(
            drop_missing_place_or_time(readings)
        ).withColumns(range_checked_cols)
        training_data = seasonal_lookup.join(
            training_data, "left", salt_by="reading_id"
        )
        moments = materialize(
            _aggregate_moments(_remove_outliers(_with_features(training_data)))
        )
        block_stats = _compute_block_stats(moments).join(
            seasonal_lookup.table, list(PLACE), "left"
        )
        with self._versions.publishing() as version_dir:
            _BLOCK_TABLE.write(block_stats, f"{version_dir}/blocks")
            _SECTOR_TABLE.write(
                _compute_sector_stats(moments), f"{version_dir}/sectors"
            )

    def score(self, readings: DataFrame) -> DataFrame:
        """Score batch or streaming readings, returning one row per reading.

        `main_cause` names the largest component of the score. A value contributes nothing if it is
        null, or if the location had no training data for that measure. The score is null unless
        `status` is "scored"; the other statuses are "no_place", "no_time" and "unknown_place".
        """
        joined = Lookup(self._by_place(), PLACE).join(
            readings, "left", salt_by="reading_id"
        )
        stat_cols = {name: F.get(name, F.col("block")) for name in _BLOCK_STAT_COLUMNS}
        stat_cols["direction_surprise"] = F.get("direction_surprise", F.col("sector"))
        features = _with_features(_with_block_and_sector(joined).withColumns(stat_cols))
        standardized = features.withColumns(
            {
                f"{x}_z": (F.col(x) - F.col(f"{x}_mean")) / F.col(f"{x}_std")
                for x in _MIN_SPREAD
            }
        )

        temp = F.col("temp_z")
        wind = F.col("wind_z")
        correlation = F.col("correlation")
        mahalanobis_sq = (temp * temp - 2 * correlation * temp * wind + wind * wind) / (
            1 - correlation**2
        )
        score_terms = {
            "temperature": temp * temp / 2,
            "wind": wind * wind / 2,
            "combination": (mahalanobis_sq - temp * temp - wind * wind) / 2,
            "direction": F.col("direction_surprise"),
            "hour": F.col("hour_surprise"),
        }
        causes = (
            F.struct(term.alias("part"), F.lit(name).alias("name"))
            for name, term in score_terms.items()
        )
        is_scored = F.col("hour_surprise").isNotNull()
        score = total(F.coalesce(term, F.lit(0.0)) for term in score_terms.values())
        status = (
            F.when(is_scored, "scored")
            .when(
                has_place(),
                F.when(F.isnull("event_time"), "no_time").otherwise("unknown_place"),
            )
            .otherwise("no_place")
        )
        return standardized.select(
            "reading_id",
            *PLACE,
            "event_time",
            "temp_z",
            "wind_z",
            F.when(is_scored, score).alias("score"),
            F.when(is_scored, F.greatest(*causes)["name"]).alias("main_cause"),
            status.alias("status"),
        )

    def _by_place(self) -> DataFrame:
        """Load the latest model as one row per location, so that scoring needs only one join."""
        version_dir = self._versions.newest_folder()
        blocks = _BLOCK_TABLE.read(self._spark, f"{version_dir}/blocks").groupBy(
            *PLACE, *_SEASONAL_COLUMNS
        )
        sectors = _SECTOR_TABLE.read(self._spark, f"{version_dir}/sectors").groupBy(
            *PLACE
        )
        sector_arrays = _collect_as_arrays(sectors, "sector", ["direction_surprise"])
        return _collect_as_arrays(blocks, "block", _BLOCK_STAT_COLUMNS).join(
            sector_arrays, list(PLACE)
        )


def _collect_as_arrays(
    grouped: GroupedData, index_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collect each value column into an array. Groups must have one row per index, starting at 0."""
    collected = grouped.agg(
        F.sort_array(F.collect_list(F.struct(index_col, *value_cols))).alias("rows")
    )
    return collected.withColumns(
        {name: F.col("rows")[name] for name in value_cols}
    ).drop("rows")


def _with_block_and_sector(readings: DataFrame) -> DataFrame:
    block = (utc_hour("event_time") / _BLOCK_HOURS).cast("int")
    fallback_sector = F.when(F.isnotnull("winddirection"), _UNKNOWN_SECTOR)
    sector = F.coalesce(compass_sector("winddirection"), fallback_sector)
    return readings.withColumns(
        {"obs_date": utc_date("event_time"), "block": block, "sector": sector}
    )


def _with_features(readings: DataFrame) -> DataFrame:
    """Add deseasonalized temperature and the signed square root of wind speed.

    The sign is preserved so that negative wind speeds score as rare.
    """
    return readings.withColumns(
        {
            "temp": F.col("temperature") - F.coalesce(seasonal_component(), F.lit(0.0)),
            "wind": F.signum("windspeed") * F.sqrt(F.abs("windspeed")),
        }
    )


def _remove_outliers(training_data: DataFrame) -> DataFrame:
    bounds = []
    for name, min_spread in _MIN_SPREAD.items():
        quartiles = F.percentile_approx(name, [0.25, 0.75])
        margin = _FENCE_MULTIPLIER * F.greatest(
            quartiles[1] - quartiles[0], F.lit(min_spread)
        )
        bounds += [
            (quartiles[0] - margin).alias(f"{name}_low"),
            (quartiles[1] + margin).alias(f"{name}_high"),
        ]
    bounds_lookup = Lookup(training_data.groupBy(*PLACE).agg(*bounds), PLACE)
    bounded = bounds_lookup.join(training_data, salt_by="reading_id")
    for name in _MIN_SPREAD:
        in_bounds = F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
        bounded = bounded.withColumn(name, F.when(in_bounds, F.col(name)))
    return bounded


def _moment_terms() -> dict[str, Column]:
    """Return the first- and second-moment terms, each to be averaged over its non-null values."""
    temp, wind = F.col("temp"), F.col("wind")
    has_both = temp.isNotNull() & wind.isNotNull()
    paired = {
        "tw": temp * wind,
        "paired_t": F.when(has_both, temp),
        "paired_w": F.when(has_both, wind),
    }
    return {"t": temp, "w": wind, "tt": temp * temp, "ww": wind * wind, **paired}


def _aggregate_moments(training_data: DataFrame) -> DataFrame:
    sums = [F.sum(term).alias(name) for name, term in _moment_terms().items()]
    counts = [
        F.count(term).alias(f"n_{name}") for name, term in _moment_terms().items()
    ]
    return training_data.groupBy(*PLACE, "block", "sector").agg(
        F.count("*").alias("n"), *sums, *counts
    )


def _totals_by(moments: DataFrame, key: str, cardinality: int) -> DataFrame:
    """Sum the moments per location and `key`, filling unobserved `key` values with zeros."""
    key_values = F.explode(F.sequence(F.lit(0), F.lit(cardinality - 1))).alias(key)
    key_grid = moments.select(*PLACE).distinct().select(*PLACE, key_values)
    padded = moments.where(F.col(key).isNotNull()).unionByName(
        key_grid, allowMissingColumns=True
    )
    value_cols = moments.drop(*PLACE, "block", "sector").columns
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in value_cols)
    return padded.groupBy(*PLACE, key).agg(*sums)


def _surprisal() -> Column:
    """Return the negative log ratio of a count to the location's maximum, with add-one smoothing."""
    return F.log((F.max("n").over(Window.partitionBy(*PLACE)) + 1) / (F.col("n") + 1))


def _compute_sector_stats(moments: DataFrame) -> DataFrame:
    sectors = _totals_by(moments, "sector", _UNKNOWN_SECTOR + 1)
    return sectors.withColumn("direction_surprise", _surprisal())


def _compute_block_stats(moments: DataFrame) -> DataFrame:
    place_window = Window.partitionBy(*PLACE)

    def smoothed_mean(name: str) -> Column:
        count = F.col(f"n_{name}")
        prior_mean = F.try_divide(
            F.sum(name).over(place_window), F.sum(count).over(place_window)
        )
        return (F.col(name) + _PRIOR_SAMPLE_SIZE * prior_mean) / (
            count + _PRIOR_SAMPLE_SIZE
        )

    means = _totals_by(moments, "block", _BLOCKS).withColumns(
        {
            "hour_surprise": _surprisal(),
            **{name: smoothed_mean(name) for name in _moment_terms()},
        }
    )
    t, w, tt, ww, tw, paired_t, paired_w = map(F.col, _moment_terms())
    temp_std = F.sqrt(F.greatest(tt - t * t, F.lit(_MIN_SPREAD["temp"] ** 2)))
    wind_std = F.sqrt(F.greatest(ww - w * w, F.lit(_MIN_SPREAD["wind"] ** 2)))
    covariance = F.coalesce(tw - paired_t * paired_w, F.lit(0.0))
    correlation = clamp(
        covariance / (temp_std * wind_std), -_MAX_CORRELATION, _MAX_CORRELATION
    )
    return means.withColumns(
        {
            "temp_mean": t,
            "temp_std": temp_std,
            "wind_mean": w,
            "wind_std": wind_std,
            "correlation": correlation,
        }
    )
