"""Run all streaming queries of the speed layer as one monitored group.

live topic -> graded topic -+-> reading archive
                            +-> sliding windows
                            +-> reading feed
                            +-> anomaly archive
                            +-> anomaly topic -> anomaly feed
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.weather import ALERT_SCALES
from skytally.operators.anomalies import (
    DEFAULT_RULES,
    AnomalyRules,
    counts_by_kind,
    parse_anomalies,
)
from skytally.operators.grading import graded_readings
from skytally.schemas import PLACE
from skytally.sources import layouts
from skytally.sources.archive import Archive
from skytally.sources.topics import FileTopic, Topic
from skytally.streaming import feeds
from skytally.streaming.aggregates import sliding_window_table, start_sliding_windows
from skytally.streaming.anomalies import start_detection
from skytally.streaming.readings import start_archiving, start_grading
from skytally.streaming.running import StreamGroup, StreamRun


class SpeedLayer:
    """Manages the speed layer's outputs under `output_dir`. Both topics default to that directory."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        graded_topic: Topic | None = None,
        anomaly_topic: Topic | None = None,
    ):
        self.graded_topic = graded_topic or FileTopic(
            spark, f"{output_dir}/graded_topic"
        )
        self.anomaly_topic = anomaly_topic or FileTopic(
            spark, f"{output_dir}/anomaly_topic"
        )
        self.reading_archive = Archive(
            spark, f"{output_dir}/readings", layouts.READING_ARCHIVE
        )
        self.anomaly_archive = Archive(
            spark, f"{output_dir}/anomalies", layouts.ANOMALY_ARCHIVE
        )
        self.windows = sliding_window_table(spark, f"{output_dir}/windows")
        self.reading_feed = feeds.reading_feed(spark, f"{output_dir}/reading_feed")
        self.anomaly_feed = feeds.anomaly_feed(spark, f"{output_dir}/anomaly_feed")

    def run(
        self,
        messages: DataFrame,
        profile: DataFrame,
        run: StreamRun,
        rules: AnomalyRules = DEFAULT_RULES,
        lateness: str | None = None,
    ) -> None:
        """Start all queries and wait for them to terminate, stopping them all if one fails.

        An `availableNow` query must not start until its upstream query has terminated. With a
        trigger interval, all queries start at once. `lateness` bounds the sliding window state.
        """
        with StreamGroup() as group:
            grading_queries = group.add(
                start_grading(messages, self.graded_topic, run.part("grading"))
            )
            if not run.every:
                group.wait(grading_queries)

            graded = self.graded_topic.stream()
            anomaly_sinks = self.anomaly_topic, self.anomaly_archive
            detection_queries = group.add(
                *start_detection(
                    graded, profile, *anomaly_sinks, run.part("detection"), rules
                )
            )
            group.add(
                start_sliding_windows(
                    graded, self.windows, run.part("windows"), lateness
                ),
                feeds.start_message_feed(
                    graded, graded_readings, self.reading_feed, run.part("reading_feed")
                ),
                start_archiving(graded, self.reading_archive, run.part("archive")),
            )
            if not run.every:
                group.wait(detection_queries)

            anomaly_messages = self.anomaly_topic.stream()
            feed_run = run.part("anomaly_feed")
            group.add(
                feeds.start_message_feed(
                    anomaly_messages, parse_anomalies, self.anomaly_feed, feed_run
                )
            )
            group.wait()

    def account(self) -> DataFrame:
        """Summarize the archived readings, alerts and anomalies per country and city."""
        level_columns = [scale.column for scale in ALERT_SCALES]
        readings = self.reading_archive.read(all_places=True).select(
            *PLACE, "event_time", *level_columns
        )
        anomalies = self.anomaly_archive.read(all_places=True).select(
            *PLACE, "variable"
        )
        return (
            readings.unionByName(anomalies, allowMissingColumns=True)
            .groupBy(*PLACE)
            .agg(
                F.count_if(F.isnull("variable")).alias("archived"),
                *(
                    F.count_if(s.is_raised()).alias(f"{s.hazard}_alerts")
                    for s in ALERT_SCALES
                ),
                F.max("event_time").alias("last_event_time"),
                *counts_by_kind(),
            )
        )
