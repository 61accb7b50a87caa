"""Streaming queries that grade, archive and deduplicate readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.weather import ALERT_SCALES, AlertScale
from skytally.operators.feeds import ARRIVAL_ORDER
from skytally.operators.grading import (
    to_archive_format,
    with_alert_levels,
    to_graded_messages,
    graded_readings,
)
from skytally.operators.messages import parse_live
from skytally.schemas import (
    COORDINATES,
    TIMESTAMP,
    LONG,
    NUMBER,
    PLACE,
    PLACE_KEY,
    build_schema,
)
from skytally.sources.archive import Archive
from skytally.sources.layouts import TableLayout
from skytally.sources.topics import Topic
from skytally.sources.versioned import VersionedTable
from skytally.streaming.running import StreamRun, apply_watermark

_OBSERVATION_SCHEMA = build_schema(
    build_schema(reading_id=LONG),
    PLACE_KEY,
    latitude=NUMBER,
    longitude=NUMBER,
    event_time=TIMESTAMP,
    temperature=NUMBER,
    windspeed=NUMBER,
)


def start_grading(
    messages: DataFrame,
    destination: Topic,
    run: StreamRun,
    lenient: bool = False,
    scales: Sequence[AlertScale] = ALERT_SCALES,
) -> StreamingQuery:
    """Publish one graded message per live message. `lenient` also parses quoted numbers."""
    graded = with_alert_levels(parse_live(messages, lenient), scales)
    return run.start(destination.sink(to_graded_messages(graded)))


def start_archiving(
    source: DataFrame, archive: Archive, run: StreamRun
) -> StreamingQuery:
    """Append every graded reading to the archive, exactly once."""
    return run.start(archive.sink(to_archive_format(source)))


def observation_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table for `start_deduplication`."""
    return VersionedTable(spark, path, TableLayout(_OBSERVATION_SCHEMA))


def start_deduplication(
    source: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    lateness: str | None = None,
) -> StreamingQuery:
    """Emit only the first reading of each observation, however late its duplicates arrive.

    With `lateness`, observations behind the watermark are evicted and all their readings dropped.

    `dropDuplicates` would keep an arbitrary duplicate within a batch. Instead, this aggregates to
    the first arrival and emits it only while the observation has been seen in a single batch.
    A batch is identified by its timestamp, which Spark checkpoints and reuses on replay.
    """
    dedup_keys = ("event_time", *COORDINATES, *PLACE)
    observations = (
        apply_watermark(graded_readings(source), lateness)
        .where(F.col("event_time").isNotNull())
        .withColumn("batch", F.current_timestamp())
        .groupBy(*dedup_keys)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "temperature", "windspeed")).alias("first"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
    )
    return run.update_table(
        observations.where("is_new").select(*dedup_keys, "first.*"), table
    )
