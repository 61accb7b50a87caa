"""Lag and rolling-window features per place. Inputs must have one row per place and day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.schemas import PLACE

# Lookback window sizes, in days.
WEEK_DAYS = 7
MONTH_DAYS = 30


def filter_lookback_history(since: date, history: DataFrame) -> DataFrame:
    """Filter `history` to the rows needed to compute features from `since` onwards."""
    # Valid dates sort correctly as strings, so this works on both forms of history and is pushed down.
    return history.where(F.col("obs_date") >= str(since - timedelta(days=MONTH_DAYS)))


def with_next_day(days: DataFrame) -> DataFrame:
    """Append a row with null measurements for the day after each place's last observation."""
    next_days = days.groupBy(*PLACE).agg(
        F.date_add(F.max("obs_date"), 1).alias("obs_date")
    )
    next_days = next_days.withColumn("month", F.month("obs_date"))
    return days.unionByName(next_days, allowMissingColumns=True)


def with_day_index(days: DataFrame) -> DataFrame:
    """Add `day`, the epoch day that this module's window functions use for ordering and offsets."""
    return days.withColumn("day", F.unix_date("obs_date"))


def _place_window() -> WindowSpec:
    return Window.partitionBy(*PLACE).orderBy("day")


def lag_days(column: str, num_days: int) -> Column:
    """Return the value `num_days` days earlier, or null if that day or any in between is missing."""
    is_contiguous = (
        F.col("day") - F.lag("day", num_days).over(_place_window()) == num_days
    )
    return F.when(is_contiguous, F.lag(column, num_days).over(_place_window()))


def trailing_mean(column: str, num_days: int) -> Column:
    """Return the mean over the preceding `num_days` days, or null if they have no values."""
    return F.avg(column).over(_place_window().rangeBetween(-num_days, -1))
