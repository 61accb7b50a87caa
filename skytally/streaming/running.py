"""Start, monitor and stop streaming queries."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.session import PARTITIONED_WRITE_SETTINGS, unless_chosen
from skytally.sources.files import Location
from skytally.sources.layouts import STREAM_METADATA_DIR, TableLayout
from skytally.sources.scratch import cached
from skytally.sources.topics import FileTopic, stream_parquet
from skytally.sources.versioned import VersionedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state store settings for a streaming query.

    With a trigger interval in `every`, such as "10 seconds", the query runs until it is stopped.
    Otherwise it processes the available data and terminates. State is kept in RocksDB, so it can
    exceed executor memory; `state_in_memory` is faster for state that is known to be small.
    """

    spark: SparkSession
    checkpoint: str
    every: str | None = None
    state_in_memory: bool = False

    def part(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer, or resume it from the checkpoint."""
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        state_store_settings = {} if self.state_in_memory else _ROCKSDB_SETTINGS
        with unless_chosen(
            self.spark, PARTITIONED_WRITE_SETTINGS | state_store_settings
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger_options)
                .start()
            )

    def fan_out(self, **writers: DataStreamWriter) -> list[StreamingQuery]:
        """Start one query per writer, each with its own checkpoint. Stop all if any fails to start."""
        with ExitStack() as cleanup:
            queries = []
            for name, writer in writers.items():
                queries.append(self.part(name).start(writer))
                cleanup.callback(queries[-1].stop)
            cleanup.pop_all()
        return queries

    @property
    def shared_copy(self) -> Location:
        """The staging directory under the checkpoint path where `share` materializes its rows."""
        return Location(self.spark, self.checkpoint) / "shared"

    def share(
        self,
        df: DataFrame,
        via: FileTopic | None = None,
        **sinks: Callable[[DataFrame], DataStreamWriter],
    ) -> list[StreamingQuery]:
        """Materialize an expensive `df` once as Parquet in `shared_copy`, then fan out to `sinks`.

        With `via`, the rows are published to that topic, whose files replace the staging copy.
        Every stage is exactly-once. Without a trigger interval, this waits for staging to finish.
        """
        staging_dir = Location(self.spark, via.path) if via else self.shared_copy
        (staging_dir / STREAM_METADATA_DIR).make_folder()
        writer = (
            via.sink(df) if via else TableLayout(df.schema).sink(df, staging_dir.path)
        )
        with ExitStack() as cleanup:
            staging_query = self.part("sharing").start(writer)
            cleanup.callback(staging_query.stop)
            if not self.every:
                staging_query.awaitTermination()
            source = stream_parquet(self.spark, staging_dir.path, df.schema)
            sink_queries = self.fan_out(
                **{name: sink(source) for name, sink in sinks.items()}
            )
            cleanup.pop_all()
        return [staging_query, *sink_queries]

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and a batch label that is stable across replays."""
        # Batch IDs start at 0 in every checkpoint, so they are not unique across streams.
        writer_id = (Location(self.spark, self.checkpoint) / "writer").remember(
            lambda: uuid4().hex
        )
        writer = df.writeStream.outputMode(mode)
        return self.start(
            writer.foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, f"{writer_id}-{batch_id}")
            )
        )

    def update_table(
        self, aggregates: DataFrame, table: VersionedTable, echo: bool = False
    ) -> StreamingQuery:
        """Write each batch's updated rows to `table`, exactly once; `echo` also prints them."""

        def write_batch(batch_df: DataFrame, batch_label: str) -> None:
            if table.versions.has(batch_label):
                # A replayed batch must still be computed, or its state would not be saved.
                batch_df.write.format("noop").mode("append").save()
                return
            table.add(batch_df, batch_label)
            if echo:
                _print_batch(
                    table.read_commits(table.versions.commits()[-1:]).select(
                        batch_df.columns
                    )
                )
            table.tidy()

        return self.for_each_batch(aggregates, write_batch, mode="update")

    def show(self, df: DataFrame, mode: str = "append") -> StreamingQuery:
        """Print each batch to the console."""

        def show_batch(batch_df: DataFrame, batch_label: str) -> None:
            with cached(batch_df):
                _print_batch(batch_df)

        return self.for_each_batch(df, show_batch, mode)


def _print_batch(batch_df: DataFrame) -> None:
    """Print a batch's row count and its top rows, untruncated, by first column descending."""
    print(f"{batch_df.count()} rows changed")
    batch_df.orderBy(batch_df[0].desc()).show(truncate=False)


class StreamGroup:
    """Context manager that monitors a group of streaming queries and stops them all on exit."""

    def __init__(self) -> None:
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, *error: object) -> None:
        for query in self._queries:
            query.stop()

    def add(self, *queries: StreamingQuery) -> tuple[StreamingQuery, ...]:
        """Register running queries with the group and return them."""
        self._queries += queries
        return queries

    def wait(self, queries: Iterable[StreamingQuery] | None = None) -> None:
        """Wait for `queries` (default: all) to terminate. Raise as soon as any in the group fails."""
        for query in self._queries if queries is None else queries:
            while not query.awaitTermination(_POLL_SECONDS):
                for other_query in self._queries:
                    if not other_query.isActive:
                        other_query.awaitTermination()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for queries to terminate. If one fails, stop the others and raise its error."""
    with StreamGroup() as group:
        group.add(*queries)
        group.wait()


def apply_watermark(readings: DataFrame, lateness: str | None) -> DataFrame:
    """Apply an event-time watermark with a delay of `lateness`, such as "2 days", if given.

    Aggregations can then drop late readings, which bounds their state. Without a watermark, every
    reading is included however late it is, and state grows indefinitely.
    """
    return readings.withWatermark("event_time", lateness) if lateness else readings
