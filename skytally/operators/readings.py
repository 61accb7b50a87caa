"""Aggregations and data quality checks for stored live readings."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import any_true, bitset_agg, exceeds
from skytally.functions.places import has_place
from skytally.functions.times import (
    SECONDS_PER_DAY,
    hour_start,
    seconds_between,
    time_bucket,
    utc_date,
    utc_hour,
)
from skytally.functions.weather import (
    PLAUSIBLE_TEMPERATURE_RANGE,
    PLAUSIBLE_WIND_RANGE,
    WIND_ALERT_SCALE,
    compass_sector,
    null_if_out_of_range,
)
from skytally.operators.feeds import ARRIVAL_ORDER
from skytally.operators.history import get_usable_rows
from skytally.operators.partitioning import choose_num_partitions
from skytally.operators.sequences import with_run_numbers
from skytally.schemas import PLACE, PLACE_DAY

# Real weather does not change by more than this and then revert within an hour.
SPIKE_THRESHOLDS = {"temperature": 10.0, "windspeed": 25.0}

_SPIKE_WINDOW_SECONDS = 30 * 60
_MEASURE_COLUMNS = ("temperature", "windspeed")


def drop_missing_place_or_time(readings: DataFrame) -> DataFrame:
    """Drop readings with a missing place or event time."""
    return readings.where(has_place() & F.col("event_time").isNotNull())


def deduplicate_observations(
    readings: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate readings by place and event time, keeping the latest arrival.

    `partition_columns` are extra columns to keep, and must be derived from place and time. Input
    already partitioned by them is not shuffled again, and is returned sorted by them, then by time.
    """
    # This aggregate sorts its input, which is fastest with the highest-cardinality key first.
    group_keys = dict.fromkeys([*partition_columns, "event_time", "city", "country"])
    grouped = drop_missing_place_or_time(readings).groupBy(*group_keys)
    latest = grouped.agg(
        F.max(F.struct(*ARRIVAL_ORDER, *_MEASURE_COLUMNS)).alias("last")
    )
    output_keys = dict.fromkeys([*PLACE, "event_time", *partition_columns])
    return latest.select(*output_keys, *(f"last.{name}" for name in _MEASURE_COLUMNS))


def aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate readings per place and hour, counting duplicate observations once."""
    return (
        deduplicate_observations(readings)
        .groupBy(*PLACE, hour_start("event_time").alias("hour_start"))
        .agg(
            F.count("*").alias("observations"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("windspeed").alias("avg_windspeed"),
            F.max("windspeed").alias("max_windspeed"),
        )
    )


def daily(readings: DataFrame) -> DataFrame:
    """Aggregate plausible values into one history row per place and day, with `hours_covered`."""
    temperature = null_if_out_of_range("temperature", PLAUSIBLE_TEMPERATURE_RANGE)
    return (
        drop_missing_place_or_time(readings)
        .groupBy(*PLACE, utc_date("event_time").alias("obs_date"))
        .agg(
            F.max(temperature).alias("temp_max"),
            F.min(temperature).alias("temp_min"),
            F.max(null_if_out_of_range("windspeed", PLAUSIBLE_WIND_RANGE)).alias(
                "wind_max"
            ),
            F.bit_count(bitset_agg(utc_hour("event_time"))).alias("hours_covered"),
        )
    )


def find_flatlines(readings: DataFrame, min_observations: int = 10) -> DataFrame:
    """Find runs of consecutive observations with constant temperature and wind, per place.

    Runs are first detected within each day. Only a day's first and last runs can cross a day
    boundary, so merging them needs two rows per place and day. Larger inputs increase the number
    of partitions rather than their size.
    """
    values = F.struct(*_MEASURE_COLUMNS)
    # Sorting by the hash first resolves most comparisons without comparing place names.
    day_keys = ("day_hash", "day", *PLACE)
    partitioned = (
        drop_missing_place_or_time(readings.dropna(subset=_MEASURE_COLUMNS))
        .withColumn("day", utc_date("event_time"))
        .withColumn("day_hash", F.hash("day", *PLACE))
        .repartition(choose_num_partitions(readings), "day_hash")
    )
    day_window = Window.partitionBy(*day_keys).orderBy("event_time")
    prev_values = F.lag(values).over(day_window)
    next_values = F.lead(values).over(day_window)
    series = deduplicate_observations(partitioned, day_keys).withColumns(
        {"before": prev_values, "after": next_values}
    )
    series = series.withColumn("at_an_end", F.isnull("before") | F.isnull("after"))
    is_unchanged = values == F.col("before")
    if min_observations > 1:
        series = series.where(
            F.col("at_an_end") | is_unchanged | (values == F.col("after"))
        )
    daily_runs = (
        with_run_numbers(series, day_window, is_unchanged)
        .groupBy(*day_keys, "run", *_MEASURE_COLUMNS)
        .agg(
            F.min("event_time").alias("stuck_from"),
            F.max("event_time").alias("stuck_until"),
            F.count("*").alias("observations"),
            F.bool_or("at_an_end").alias("at_an_end"),
        )
    )

    meets_min_length = F.col("observations") >= min_observations
    daily_runs = daily_runs.where(F.col("at_an_end") | meets_min_length)
    daily_runs = daily_runs.withColumn(
        "inside_day", F.when(~F.col("at_an_end"), F.col("day"))
    )
    place_window = Window.partitionBy(*PLACE, "inside_day").orderBy("stuck_from")
    is_new_day = F.col("day") > F.lag("day").over(place_window)
    continues_run = is_new_day & (values == F.lag(values).over(place_window))
    merged_runs = (
        with_run_numbers(daily_runs, place_window, continues=continues_run)
        .groupBy(*PLACE, "inside_day", "run", *_MEASURE_COLUMNS)
        .agg(
            F.min("stuck_from").alias("stuck_from"),
            F.max("stuck_until").alias("stuck_until"),
            F.sum("observations").alias("observations"),
        )
    )
    return merged_runs.where(meets_min_length).select(
        *PLACE, "stuck_from", "stuck_until", "observations", *_MEASURE_COLUMNS
    )


def find_spikes(
    readings: DataFrame, thresholds: Mapping[str, float] = SPIKE_THRESHOLDS
) -> DataFrame:
    """Find observations that spike above or below both the previous and the next observation.

    `thresholds` gives the difference to exceed for each measure. A value is compared with the
    nearest non-null values, which must be within 30 minutes. Each place and day is processed
    independently, with a 30-minute overlap into the adjacent days.
    """
    event_time = F.col("event_time")
    overlap = F.lit(timedelta(seconds=_SPIKE_WINDOW_SECONDS))
    days = F.sequence(
        *(
            time_bucket(bound, SECONDS_PER_DAY)
            for bound in (event_time - overlap, event_time + overlap)
        )
    )
    day_window = Window.partitionBy("day", "city", "country", "measure").orderBy(
        "event_time"
    )
    measure_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("observed_value"),
            F.lit(float(threshold)).alias("step"),
        )
        for measure, threshold in thresholds.items()
    )
    window_columns = {
        "value_before": F.lag("observed_value").over(day_window),
        "value_after": F.lead("observed_value").over(day_window),
        "pause": F.greatest(
            seconds_between(F.lag(event_time).over(day_window), event_time),
            seconds_between(event_time, F.lead(event_time).over(day_window)),
        ),
    }
    prev_diff, next_diff = (
        F.col("observed_value") - F.col(f"value_{side}") for side in ("before", "after")
    )
    is_spike = any_true(
        exceeds(sign * prev_diff, "step") & exceeds(sign * next_diff, "step")
        for sign in (1, -1)
    )
    return (
        deduplicate_observations(readings)
        .select(*PLACE, "event_time", F.inline(F.array(*measure_structs)))
        .where(F.col("observed_value").isNotNull())
        .withColumn("day", F.explode(days))
        .withColumns(window_columns)
        .where(F.col("day") == time_bucket(event_time, SECONDS_PER_DAY))
        .where((F.col("pause") <= _SPIKE_WINDOW_SECONDS) & is_spike)
        .select(
            *PLACE,
            "event_time",
            "measure",
            "value_before",
            "observed_value",
            "value_after",
        )
    )


def compute_wind_rose(readings: DataFrame) -> DataFrame:
    """Compute the count and share of each place's readings by compass sector and wind alert level."""
    sector_stats = (
        readings.withColumns(
            {
                "sector": compass_sector("winddirection"),
                WIND_ALERT_SCALE.column: WIND_ALERT_SCALE.level(),
            }
        )
        .where(has_place() & (F.col("windspeed") >= 0) & F.col("sector").isNotNull())
        .groupBy(*PLACE, "sector", WIND_ALERT_SCALE.column)
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("windspeed").alias("avg_windspeed"),
        )
    )
    place_total = F.sum("reading_count").over(Window.partitionBy(*PLACE))
    return sector_stats.withColumn("share", F.col("reading_count") / place_total)


def reconcile_with_history(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Compare live and archived maxima per place and day over the readings' arrival date range."""
    date_bounds = (
        utc_date(agg_func("arrived_at")).cast("string") for agg_func in (F.min, F.max)
    )
    start_date, end_date = readings.agg(*date_bounds).first()
    # Valid dates sort as strings, so this filter works on both history formats and is pushed down.
    in_date_range = F.col("obs_date").between(start_date, end_date)

    live = (
        drop_missing_place_or_time(readings)
        .withColumn("obs_date", utc_date("event_time"))
        .where(in_date_range)
    )
    live = live.select(*PLACE_DAY, *_MEASURE_COLUMNS, F.lit(True).alias("is_live"))
    archived = get_usable_rows(history.where(in_date_range))
    archived = archived.select(
        *PLACE_DAY, "temp_max", "wind_max", F.lit(False).alias("is_live")
    )

    status = (
        F.when(F.bool_and("is_live"), "live_only")
        .when(F.bool_or("is_live"), "both")
        .otherwise("history_only")
    )
    comparisons = []
    for prefix, live_measure in (("temp", "temperature"), ("wind", "windspeed")):
        live_max = F.max(live_measure)
        history_max = F.max(f"{prefix}_max")
        comparisons += [
            live_max.alias(f"live_{prefix}_max"),
            history_max.alias(f"history_{prefix}_max"),
            (live_max - history_max).alias(f"{prefix}_difference"),
        ]
    combined = live.unionByName(archived, allowMissingColumns=True)
    return combined.groupBy(*PLACE_DAY).agg(status.alias("status"), *comparisons)
