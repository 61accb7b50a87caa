"""Sessionization of each place's severe alerts into episodes.

Spark's session windows would either require a watermark, which drops late readings, or rewrite
all episodes in every batch. Instead, each batch is aggregated to one span per place and half hour
and merged with overlapping or nearby stored episodes. Only the affected episodes are written back.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import SECONDS_PER_DAY, seconds_between, time_bucket
from skytally.functions.weather import ALERT_SCALES
from skytally.operators.distributions import explode_measures
from skytally.operators.episodes import (
    MAX_PAUSE_SECONDS,
    merge_spans,
    sessionize_events,
)
from skytally.operators.grading import graded_readings
from skytally.operators.readings import drop_missing_place_or_time
from skytally.schemas import (
    BOOLEAN,
    TIMESTAMP,
    LONG,
    NUMBER,
    PLACE,
    PLACE_KEY,
    STRING,
    build_schema,
)
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import cached
from skytally.sources.versioned import PERIOD, VersionedTable
from skytally.streaming.running import StreamRun

_SERIES_KEYS = (*PLACE, "hazard")
_EPISODE_SCHEMA = build_schema(
    PLACE_KEY,
    hazard=STRING,
    episode_start=TIMESTAMP,
    episode_end=TIMESTAMP,
    reading_count=LONG,
    peak_value=NUMBER,
)


class EpisodeStore:
    """A table of episodes. An episode ends when no severe alert follows within `max_gap_seconds`."""

    def __init__(
        self, spark: SparkSession, path: str, max_gap_seconds: int = MAX_PAUSE_SECONDS
    ):
        self._pause = max_gap_seconds
        # Partition by end day so that a batch can skip episodes that ended long ago.
        # `absorbed` tombstones the old row of an episode that is merged or extends into a new day.
        layout = TableLayout(
            build_schema(_EPISODE_SCHEMA, end_day=LONG, absorbed=BOOLEAN)
        )
        keys = (*_SERIES_KEYS, "episode_start", "end_day")
        self._table = VersionedTable(spark, path, layout, keys, period=F.col("end_day"))

    def read(self, period_filter: Column | None = None) -> DataFrame:
        """Read the episodes, including open ones. `period_filter` selects end-day partitions."""
        return (
            self._table.read(period_filter)
            .where(~F.col("absorbed"))
            .select(_EPISODE_SCHEMA.names)
        )

    def start(self, source: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that keeps the episodes up to date. Readings may arrive out of order."""
        return run.for_each_batch(
            _extract_severe_alerts(graded_readings(source)), self._merge
        )

    def _merge(self, alerts: DataFrame, label: str) -> None:
        key = F.struct(
            "episode_start",
            time_bucket("episode_end", SECONDS_PER_DAY).alias("end_day"),
        )
        with cached(sessionize_events(alerts, _SERIES_KEYS, self._pause)) as spans:
            min_start_seconds = spans.agg(
                F.min(F.unix_seconds("episode_start"))
            ).first()[0]
            if min_start_seconds is None:
                return
            existing_df = self._within_reach(
                spans, (min_start_seconds - self._pause) // SECONDS_PER_DAY
            )
            merged_df = merge_spans(
                existing_df.withColumn("key", key).unionByName(
                    spans, allowMissingColumns=True
                ),
                _SERIES_KEYS,
                self._pause,
                F.collect_list("key").alias("stored_keys"),
            )
            keyed_df = merged_df.withColumn(
                "key", F.explode(F.array_union(F.array(key), "stored_keys"))
            )
            key_columns = {
                name: F.col("key")[name] for name in ("episode_start", "end_day")
            }
            self._table.add(
                keyed_df.withColumns({"absorbed": F.col("key") != key, **key_columns}),
                label,
            )
        self._table.tidy()

    def _within_reach(self, spans: DataFrame, min_end_day: int) -> DataFrame:
        bounds_df = spans.groupBy(*_SERIES_KEYS).agg(
            F.min("episode_start").alias("first_alert"),
            F.max("episode_end").alias("last_alert"),
        )
        return (
            self.read(F.col(PERIOD) >= min_end_day)
            .join(bounds_df, list(_SERIES_KEYS))
            .where(seconds_between("episode_end", "first_alert") <= self._pause)
            .where(seconds_between("last_alert", "episode_start") <= self._pause)
            .select(*_EPISODE_SCHEMA.names)
        )


def _extract_severe_alerts(readings: DataFrame) -> DataFrame:
    """Return one row per reading and hazard whose measured `value` exceeds the severe threshold."""
    severe_values = {
        s.hazard: F.when(F.col(s.measure) > s.upper, F.col(s.measure))
        for s in ALERT_SCALES
    }
    alerts = drop_missing_place_or_time(readings).select(
        *PLACE, "event_time", explode_measures(severe_values)
    )
    return alerts.where(F.col("value").isNotNull()).withColumnRenamed(
        "measure", "hazard"
    )
