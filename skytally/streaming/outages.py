"""Detect feed outages: places whose pollers have stopped sending readings.

The current time is the latest arrival time across the stream, not the wall clock. A replay
therefore finds the same outages, and a stalled job does not report an outage for every place.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.places import has_place
from skytally.functions.times import SECONDS_PER_HOUR, seconds_between, time_bucket
from skytally.operators.grading import graded_readings
from skytally.schemas import TIMESTAMP, LONG, PLACE, PLACE_KEY, build_schema
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import cached
from skytally.sources.versioned import VersionedTable
from skytally.streaming.running import StreamRun

_LAST_SEEN_SCHEMA = build_schema(PLACE_KEY, last_seen=TIMESTAMP)
# A retracted outage is soft-deleted: its row remains, with a null `silent_seconds`.
_OUTAGE_SCHEMA = build_schema(
    _LAST_SEEN_SCHEMA, resumed_at=TIMESTAMP, silent_seconds=LONG
)


class FeedOutageStore:
    """Stores detected outages. An ongoing outage has a null `resumed_at` and grows with each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_silence_seconds: int = SECONDS_PER_HOUR,
    ):
        self._silence = max_silence_seconds
        self._outages = VersionedTable(
            spark,
            f"{path}/outages",
            TableLayout(_OUTAGE_SCHEMA),
            _LAST_SEEN_SCHEMA.names,
        )
        self._last_seen = VersionedTable(
            spark, f"{path}/last_seen", TableLayout(_LAST_SEEN_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Return all outages detected so far, excluding retracted ones."""
        return self._outages.read().where(F.col("silent_seconds").isNotNull())

    def start(self, source: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start outage detection. Late data can split or retract an outage, but never opens one."""
        arrivals = graded_readings(source, PLACE).select(*PLACE, "arrived_at")
        return run.for_each_batch(arrivals, self._follow)

    def _follow(self, arrivals: DataFrame, batch_label: str) -> None:
        # No outage fits within one time bucket, so only a bucket's first and last arrival matter.
        buckets = arrivals.groupBy(
            *PLACE, time_bucket("arrived_at", self._silence).alias("slot")
        ).agg(
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        previous_state = self._last_seen.read()
        buckets = buckets.join(
            previous_state.withColumnRenamed("last_seen", "known_until"),
            list(PLACE),
            "left",
        )
        with cached(buckets):
            last_seen_times = buckets.select(previous_state.columns).union(
                previous_state
            )
            outage_updates = self._since(
                previous_state,
                buckets,
                now=last_seen_times.agg(F.max("last_seen")).scalar(),
            )
            late_buckets = buckets.where(F.col("first_seen") < F.col("known_until"))
            if not late_buckets.isEmpty():
                outage_updates = outage_updates.union(self._split_by(late_buckets))
            # Write outages first, so a replay after a crash between the writes sees the same state.
            self._outages.add(outage_updates, batch_label)
            new_state = last_seen_times.groupBy(*PLACE).agg(
                F.max("last_seen").alias("last_seen")
            )
            self._last_seen.replace(new_state, batch_label)
        self._outages.tidy()
        self._last_seen.tidy()

    def _since(
        self, previous_state: DataFrame, buckets: DataFrame, now: Column
    ) -> DataFrame:
        """Return outage updates for the gaps since each place's last known arrival."""
        previous_stream_time = previous_state.agg(F.max("last_seen")).scalar()
        was_reported = (
            seconds_between("last_seen", previous_stream_time) > self._silence
        )
        new_buckets = buckets.where(
            F.isnull("known_until") | (F.col("last_seen") > F.col("known_until"))
        )
        # Readings without a place have no outages, but they still advance stream time.
        activity = new_buckets.unionByName(
            previous_state.withColumn("reported", was_reported),
            allowMissingColumns=True,
        )
        resumed_at = F.lead("first_seen").over(
            Window.partitionBy(*PLACE).orderBy("last_seen")
        )
        gaps = activity.where(has_place()).withColumn("resumed_at", resumed_at)
        return self._changes(gaps, F.coalesce("resumed_at", now))

    def _split_by(self, late_buckets: DataFrame) -> DataFrame:
        """Split closed outages at the late arrivals that fall within them."""
        closed_outages = (
            self.read()
            .select(*PLACE, "last_seen", "resumed_at")
            .toDF(*PLACE, "began", "ended")
        )
        overlaps_outage = (F.col("last_seen") > F.col("began")) & (
            F.col("first_seen") < F.col("ended")
        )
        overlapping_buckets = late_buckets.join(closed_outages, list(PLACE)).where(
            overlaps_outage
        )
        outage_starts = overlapping_buckets.select(*PLACE, "began", "ended").distinct()
        outage_starts = outage_starts.withColumns(
            {"last_seen": F.col("began"), "reported": F.lit(True)}
        )
        outage_window = Window.partitionBy(*PLACE, "began").orderBy("last_seen")
        resumed_at = F.coalesce(F.lead("first_seen").over(outage_window), "ended")
        activity = overlapping_buckets.unionByName(
            outage_starts, allowMissingColumns=True
        )
        return self._changes(
            activity.withColumn("resumed_at", resumed_at), F.col("resumed_at")
        )

    def _changes(self, gaps: DataFrame, end_time: Column) -> DataFrame:
        """Return gaps over the outage threshold, and retractions for `reported` gaps that are not."""
        gap_seconds = F.col("silent_seconds")
        return (
            gaps.withColumn("silent_seconds", seconds_between("last_seen", end_time))
            .where((gap_seconds > self._silence) | F.col("reported"))
            .withColumn(
                "silent_seconds",
                F.when(gap_seconds > self._silence, F.floor(gap_seconds)),
            )
            .select(_OUTAGE_SCHEMA.names)
        )
