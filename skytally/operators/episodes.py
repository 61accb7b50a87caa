"""Sessionization of closely spaced events into episodes.

Events are pre-aggregated to one span per series and time bucket before any shuffle. This bounds
the number of rows per series and day, regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import seconds_between, time_bucket
from skytally.operators.sequences import preceding_rows_window, with_run_numbers
from skytally.schemas import PLACE

MAX_PAUSE_SECONDS = 30 * 60


def sessionize_events(
    events: DataFrame, series_keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Aggregate events (`event_time`, `value`) into spans with no gap over `max_gap_seconds`."""
    buckets = events.groupBy(
        *series_keys, time_bucket("event_time", max_gap_seconds).alias("slot")
    )
    return buckets.agg(
        F.min("event_time").alias("episode_start"),
        F.max("event_time").alias("episode_end"),
        F.count("*").alias("reading_count"),
        F.max("value").alias("peak_value"),
    ).drop("slot")


def merge_spans(
    spans: DataFrame,
    series_keys: Sequence[str],
    max_gap_seconds: int,
    *aggregates: Column
) -> DataFrame:
    """Merge spans within a series that overlap or are at most `max_gap_seconds` apart.

    Any extra `aggregates` are computed per merged span.
    """
    window = Window.partitionBy(*series_keys).orderBy("episode_start")
    latest_end = F.max("episode_end").over(preceding_rows_window(window))
    continues_episode = seconds_between(latest_end, "episode_start") <= max_gap_seconds
    episodes = with_run_numbers(spans, window, continues=continues_episode).groupBy(
        *series_keys, "run"
    )
    return episodes.agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("reading_count").alias("reading_count"),
        F.max("peak_value").alias("peak_value"),
        *aggregates,
    ).drop("run")


def build_anomaly_episodes(
    anomalies: DataFrame, max_gap_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Sessionize per-poll anomalies by place and variable, returning one row per episode.

    `peak_deviation` is the maximum absolute deviation from the expected value. It is null for
    alert anomalies.
    """
    series_keys = (*PLACE, "variable")
    events = anomalies.withColumn(
        "value", F.abs(F.col("observed_value") - F.col("expected_value"))
    )
    episodes = merge_spans(
        sessionize_events(events, series_keys, max_gap_seconds),
        series_keys,
        max_gap_seconds,
    )
    return episodes.withColumnRenamed("peak_value", "peak_deviation")
