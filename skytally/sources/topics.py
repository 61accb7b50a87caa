"""JSON message topics, backed by Kafka or by a directory that stands in for a broker.

Both backends expose messages as rows of `message_id`, `arrived_at` and `payload`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from skytally.schemas import MESSAGE
from skytally.sources.files import Location
from skytally.sources.layouts import TableLayout

EARLIEST, LATEST = "earliest", "latest"
START_POSITIONS = (EARLIEST, LATEST)

_MESSAGE_LAYOUT = TableLayout(MESSAGE)
_KAFKA_SCHEME = "kafka://"
_ID_HEADER = "message_id"
_ARRIVAL_HEADER = "arrived_at_micros"


class Topic(Protocol):
    """The interface that jobs use to read from and write to a topic."""

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""

    def stream(self, start: str = EARLIEST, checkpoint: str | None = None) -> DataFrame:
        """Read messages as a stream. `start` applies only to the first run with `checkpoint`."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the Kafka topic at `kafka://host:port,host:port/name`, or a file topic at any other `uri`.

    Kafka connector options may be passed in the query string, e.g. `?maxOffsetsPerTrigger=1000000`.
    """
    if not uri.startswith(_KAFKA_SCHEME):
        return FileTopic(spark, uri)
    topic, _, options = uri.removeprefix(_KAFKA_SCHEME).partition("?")
    servers, _, name = topic.partition("/")
    if not servers or not name:
        raise ValueError(
            f"expected {_KAFKA_SCHEME}servers/topic, got {_KAFKA_SCHEME}{topic}"
        )
    return KafkaTopic(spark, servers, name, dict(parse_qsl(options)))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.parquet(path)


def _validate_start_position(start: str) -> None:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, got {start!r}")


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files, written either by batch jobs or by a single stream.

    The streaming sink stores `extra_columns` alongside each message. Topic consumers ignore them.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    extra_columns: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        return _MESSAGE_LAYOUT.read(self.spark, self.path)

    def stream(self, start: str = EARLIEST, checkpoint: str | None = None) -> DataFrame:
        _validate_start_position(start)
        location = Location(self.spark, self.path)
        if not location.exists():
            location.make_folder()
        messages = stream_parquet(self.spark, self.path, MESSAGE, self.files_per_batch)
        if start == EARLIEST:
            return messages
        if checkpoint is None:
            raise ValueError(
                "starting at the latest message needs a checkpoint to remember it in"
            )
        cutoff_micros = (Location(self.spark, checkpoint) / "start").remember(
            self._last_written
        )
        modified_at = F.col("_metadata.file_modification_time")
        return messages.where(
            modified_at > F.timestamp_micros(F.lit(int(cutoff_micros)))
        )

    def publish(self, messages: DataFrame) -> None:
        _MESSAGE_LAYOUT.write(messages, self.path)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        output_df = messages.select(*MESSAGE.names, *self.extra_columns)
        return TableLayout(output_df.schema).sink(output_df, self.path)

    def _last_written(self) -> str:
        files = self.spark.read.format("binaryFile").load(self.path)
        return str(files.agg(F.max(F.unix_micros("modificationTime"))).first()[0] or 0)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the session's classpath.

    The record value is the raw JSON payload. The message ID and original arrival time are sent as
    headers, which preserves arrival order across topics. Records from other producers get an ID
    derived from their partition and offset, and use the record timestamp as their arrival time.
    Records have no key, so high-volume cities are spread across all partitions.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(
            **self._source_options(EARLIEST)
        )
        return _from_kafka_records(reader.load())

    def stream(self, start: str = EARLIEST, checkpoint: str | None = None) -> DataFrame:
        _validate_start_position(start)
        reader = self.spark.readStream.format(self.connector).options(
            **self._source_options(start)
        )
        return _from_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        writer = _to_kafka_records(messages).write.format(self.connector)
        writer.options(**self._sink_options()).mode("append").save()

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        writer = _to_kafka_records(messages).writeStream.format(self.connector)
        return writer.options(**self._sink_options())

    def _source_options(self, start: str) -> dict[str, str]:
        subscription = {
            "subscribe": self.name,
            "startingOffsets": start,
            "includeHeaders": "true",
        }
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def _sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def _parse_numeric_header(name: str) -> Column:
    """Parse the named record header as a bigint, or return null if it is missing or invalid."""
    header = F.get(F.filter("headers", lambda entry: entry["key"] == name), 0)
    return header["value"].cast("string").try_cast("bigint")


def _from_kafka_records(records: DataFrame) -> DataFrame:
    # 44 bits of offset and 18 of partition; bit 62 prevents collisions with IDs from headers.
    fallback_id = (
        F.shiftleft(F.col("partition").cast("bigint"), 44) + F.col("offset") + (1 << 62)
    )
    return records.select(
        F.coalesce(_parse_numeric_header(_ID_HEADER), fallback_id).alias("message_id"),
        F.coalesce(
            F.timestamp_micros(_parse_numeric_header(_ARRIVAL_HEADER)), "timestamp"
        ).alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    header_values = {
        _ID_HEADER: F.col("message_id"),
        _ARRIVAL_HEADER: F.unix_micros("arrived_at"),
    }
    headers = (
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return messages.select(
        F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )
