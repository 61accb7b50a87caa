"""Streaming jobs that maintain the dashboard feeds of the latest readings and anomalies."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from skytally import schemas
from skytally.operators.feeds import FEED_SIZE, get_latest_rows
from skytally.schemas import TIMESTAMP, INT, build_schema
from skytally.sources.layouts import TableLayout
from skytally.sources.versioned import VersionedTable
from skytally.streaming.running import StreamRun


def _feed_table(
    spark: SparkSession, path: str, entry_schema: StructType
) -> VersionedTable:
    schema = build_schema(
        build_schema(feed_position=INT), entry_schema, arrived_at=TIMESTAMP
    )
    return VersionedTable(spark, path, TableLayout(schema, "json"))


def reading_feed(spark: SparkSession, path: str) -> VersionedTable:
    """Return the feed table for graded readings: one small JSON file per version, newest first."""
    return _feed_table(spark, path, schemas.GRADED_READING)


def anomaly_feed(spark: SparkSession, path: str) -> VersionedTable:
    """Return the feed table for anomalies."""
    return _feed_table(spark, path, schemas.ANOMALY)


def start_feed(
    entries: DataFrame, feed: VersionedTable, run: StreamRun, size: int = FEED_SIZE
) -> StreamingQuery:
    """Maintain the latest `size` entries by arrival time in `feed`, which is always readable."""
    feed_entries = entries.select(*_entry_columns(feed))
    return run.for_each_batch(
        feed_entries, lambda batch_df, label: _refresh_feed(feed, batch_df, size, label)
    )


def start_message_feed(
    messages: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    feed: VersionedTable,
    run: StreamRun,
    size: int = FEED_SIZE,
) -> StreamingQuery:
    """Like `start_feed`, but for topic messages. Only the latest messages in a batch are parsed.

    `parse` must return one entry per message, preserving the message's ID and arrival time.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        latest_messages = batch_df.orderBy(
            F.desc("arrived_at"), F.desc("message_id")
        ).limit(size)
        _refresh_feed(feed, parse(latest_messages), size, label)

    return run.for_each_batch(messages, process_batch)


def _entry_columns(feed: VersionedTable) -> list[str]:
    return [name for name in feed.layout.schema.names if name != "feed_position"]


def _refresh_feed(
    feed: VersionedTable, entries: DataFrame, size: int, label: str
) -> None:
    columns = _entry_columns(feed)
    feed.replace(
        get_latest_rows(
            entries.select(*columns).union(feed.read().select(*columns)), size
        ),
        label,
    )
    feed.tidy()
