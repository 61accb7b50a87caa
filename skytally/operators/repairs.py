"""Repairs for known data quality issues in the daily history, applied before building a profile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import exceeds
from skytally.functions.weather import PLAUSIBLE_TEMPERATURE_RANGE, null_if_out_of_range
from skytally.operators.history import (
    MONTH_KEY,
    has_any_measure,
    get_usable_rows,
    with_month_key,
)
from skytally.operators.lookups import Lookup
from skytally.operators.partitioning import choose_num_partitions
from skytally.schemas import DAY_MEASURES, PLACE

# Inclusive ranges covering every value ever measured: in Celsius, and in any common wind speed unit.
# They are wider than the plausible ranges to preserve valid values from ice caps and summits.
POSSIBLE_TEMPERATURE = (-90.0, 60.0)
POSSIBLE_WIND = (0.0, 410.0)

_MAX_PLAUSIBLE_FAHRENHEIT = PLAUSIBLE_TEMPERATURE_RANGE[1] * 9 / 5 + 32
_TEMPERATURE_COLUMNS = ("temp_max", "temp_min")

# Outlier fences lie _FENCE_MULTIPLIER median-to-quartile distances from the monthly median, and at
# least _MIN_FENCE_DISTANCE from it. Wind may also exceed the median by _STORM_FACTOR times the
# median, which allows for storms but not for tenfold spikes.
_FENCE_MULTIPLIER = 8.0
_MIN_FENCE_DISTANCE = 20.0
_STORM_FACTOR = 3.0
# With fewer days there is no majority to determine which temperature is the outlier.
_MIN_DAYS = 3


def detect_fahrenheit_places(
    history: DataFrame, min_share: float = 0.1, min_days: int = 7
) -> DataFrame:
    """Find places where at least `min_share` of the highs are plausible only in Fahrenheit.

    That fraction is returned as `share`. These highs must span `min_days`, so that duplicates of a
    single spike do not qualify. A place that never reaches 60 degrees Fahrenheit is
    indistinguishable from one that reports Celsius.
    """
    high = F.col("temp_max")
    is_fahrenheit = (high > PLAUSIBLE_TEMPERATURE_RANGE[1]) & (
        high <= _MAX_PLAUSIBLE_FAHRENHEIT
    )
    non_null_highs = get_usable_rows(history).where(high.isNotNull())
    place_stats = non_null_highs.groupBy(*PLACE).agg(
        F.avg(is_fahrenheit.cast("double")).alias("share"),
        F.min(F.when(is_fahrenheit, F.col("obs_date"))).alias("first_date"),
        F.max(F.when(is_fahrenheit, F.col("obs_date"))).alias("last_date"),
    )
    span_days = F.datediff("last_date", "first_date") + 1
    return place_stats.where((F.col("share") >= min_share) & (span_days >= min_days))


def convert_to_celsius(history: DataFrame) -> DataFrame:
    """Return usable rows, converting to Celsius for places found by `detect_fahrenheit_places`."""
    fahrenheit_places = detect_fahrenheit_places(history).select(
        *PLACE, F.lit(True).alias("in_fahrenheit")
    )
    flagged = Lookup(fahrenheit_places, PLACE).join(
        get_usable_rows(history), "left", salt_by="obs_date"
    )
    celsius_columns = {
        name: F.when(F.col("in_fahrenheit"), (F.col(name) - 32) * 5 / 9).otherwise(
            F.col(name)
        )
        for name in _TEMPERATURE_COLUMNS
    }
    return flagged.withColumns(celsius_columns).drop("in_fahrenheit")


def _monthly_stats(measure: str) -> dict[str, Column]:
    """Return window expressions for a measure's quartiles and day count per place and month."""
    month_window = Window.partitionBy(*MONTH_KEY)
    value = F.when(~F.col("is_copy"), F.col(measure))
    value_date = F.when(value.isNotNull(), F.col("obs_date"))
    count, first_date, last_date = (
        agg_func(value_date).over(month_window) for agg_func in (F.count, F.min, F.max)
    )
    return {
        f"{measure}_quartiles": F.percentile_approx(value, [0.25, 0.5, 0.75]).over(
            month_window
        ),
        f"{measure}_days": F.least(count, F.datediff(last_date, first_date) + 1),
    }


def _is_spike(measure: str) -> Column:
    """Check whether a value is outside the outlier fences around its monthly median.

    Uses the smaller median-to-quartile distance, since spikes may have inflated the other.
    """
    q1, median, q3 = (F.col(f"{measure}_quartiles")[i] for i in range(3))
    fence_distance = _FENCE_MULTIPLIER * F.least(median - q1, q3 - median)
    has_enough_days = F.col(f"{measure}_days") >= _MIN_DAYS
    if measure == "wind_max":
        # Wind only spikes upwards, so even with just two values the lower one can be trusted.
        fence_distance = F.greatest(fence_distance, _STORM_FACTOR * median)
        has_enough_days = F.lit(True)
    return has_enough_days & exceeds(
        F.abs(F.col(measure) - median),
        F.greatest(fence_distance, F.lit(_MIN_FENCE_DISTANCE)),
    )


def _nullify_spikes(df: DataFrame, num_partitions: int) -> DataFrame:
    """Set values outside their monthly outlier fences to null.

    Exact duplicate rows count once towards the fences. A single shuffle by place and calendar
    month is used both to compute and to apply them.
    """
    partitioned = with_month_key(df).repartition(num_partitions, "month_hash")
    row_values = F.struct("obs_date", *DAY_MEASURES)
    month_window = Window.partitionBy(*MONTH_KEY).orderBy("obs_date", *DAY_MEASURES)
    flagged = partitioned.withColumn(
        "is_copy", row_values.eqNullSafe(F.lag(row_values).over(month_window))
    )
    statistics = {
        name: stat for m in DAY_MEASURES for name, stat in _monthly_stats(m).items()
    }
    cleaned_columns = (
        F.when(_is_spike(m), None).otherwise(F.col(m)).alias(m) for m in DAY_MEASURES
    )
    return flagged.withColumns(statistics).select(
        *MONTH_KEY, "obs_date", *cleaned_columns
    )


def repair(history: DataFrame, keep_month_key: bool = False) -> DataFrame:
    """Convert usable rows to Celsius, null impossible values and spikes, and swap inverted highs/lows.

    Spikes are detected per place and calendar month, so a windy summit keeps its values.
    Rows with only null measures are dropped, so that another row for that day can be used instead.
    `keep_month_key` retains the `MONTH_KEY` columns, avoiding a shuffle and sort in `deduplicate`.
    """
    range_checked = {
        name: null_if_out_of_range(name, POSSIBLE_TEMPERATURE)
        for name in _TEMPERATURE_COLUMNS
    }
    range_checked["wind_max"] = null_if_out_of_range("wind_max", POSSIBLE_WIND)
    cleaned = _nullify_spikes(
        convert_to_celsius(history).withColumns(range_checked),
        choose_num_partitions(history),
    )
    high, low = F.col("temp_max"), F.col("temp_min")
    return cleaned.where(has_any_measure()).select(
        *(MONTH_KEY if keep_month_key else PLACE),
        "obs_date",
        F.when(low > high, low).otherwise(high).alias("temp_max"),
        F.when(low > high, high).otherwise(low).alias("temp_min"),
        "wind_max",
    )
