"""Table storage layouts: schema, file format and partitioning."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from skytally import schemas
from skytally.functions.json_text import LOSSLESS_WRITE_OPTIONS
from skytally.schemas import INT, LONG, PLACE, STRING, build_schema
from skytally.session import (
    PARTITIONED_WRITE_SETTINGS,
    get_file_listing_settings,
    unless_chosen,
)
from skytally.sources.files import Location

STREAM_METADATA_DIR = "_spark_metadata"

# File systems allow 255 bytes per path segment; this leaves room for the column name.
_MAX_PARTITION_NAME_BYTES = 240
# Characters that Spark percent-encodes (three bytes each) in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HASH_LENGTH = 64


def check_not_stream_sink(spark: SparkSession, path: str) -> None:
    """Raise if `path` is a streaming sink, where Spark reads only the files in the metadata log."""
    if (Location(spark, path) / STREAM_METADATA_DIR).exists():
        raise ValueError(
            f"{path} is filled by a stream; its readers would miss a batch"
        )


def _is_safe_partition_value(value: Column) -> Column:
    size = F.octet_length(value)
    escaped_size = size + 2 * F.regexp_count(value, F.lit(_PARTITION_ESCAPE_PATTERN))
    within_limit = (3 * size <= _MAX_PARTITION_NAME_BYTES) | (
        escaped_size <= _MAX_PARTITION_NAME_BYTES
    )
    # This runs on every row, so use plain comparisons to avoid the string decoding a regex needs.
    is_null_sentinel = value == "__HIVE_DEFAULT_PARTITION__"
    has_temp_suffix = value.endswith("._COPYING_")
    has_invalid_chars = value.contains("\x00") | value.contains("}")
    return within_limit & ~(is_null_sentinel | has_temp_suffix | has_invalid_chars)


def _encode_partition_value(value: Column) -> Column:
    return F.when(~_is_safe_partition_value(value), F.sha2(value, 256)).when(
        value != "", value
    )


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table. Data written and read with the same layout round-trips.

    A partition value that is not a valid directory name, such as a very long city name, is hashed,
    and the original is stored in a data column. Empty partition values are read back as null.
    `stored_as` maps column names to their names in the files, where they differ.
    """

    schema: StructType
    format: str = "parquet"
    partitions: tuple[str, ...] = ()
    stored_as: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        """Append `df` to the table at `path`."""
        check_not_stream_sink(df.sparkSession, path)
        writer = (
            self._to_files(df).write.format(self.format).options(**self._write_options)
        )
        with unless_chosen(
            df.sparkSession, PARTITIONED_WRITE_SETTINGS if self.partitions else {}
        ):
            writer.partitionBy(*self.partitions).mode("append").save(path)

    def sink(self, df: DataFrame, path: str) -> DataStreamWriter:
        """Return a stream writer that appends each row to `path` exactly once."""
        writer = self._to_files(df).writeStream.format(self.format).option("path", path)
        return writer.options(**self._write_options).partitionBy(*self.partitions)

    def read(
        self,
        spark: SparkSession,
        path: str,
        subdirs: Sequence[str] | None = None,
        metadata_filter: Callable[[DataFrame], DataFrame] | None = None,
        all_places: bool = False,
    ) -> DataFrame:
        """Read the table at `path`, or only the given `subdirs`.

        Filters on partition columns prune partitions. `metadata_filter` filters the stored rows
        by their file's `_metadata`; files that it excludes may already have been deleted.

        Pruning requires one scan per combination of plain and hashed partition values. Set
        `all_places` to read the same rows in a single scan, without pruning on string partitions.
        """
        reader = self._reader(spark).option(
            "ignoreMissingFiles", metadata_filter is not None
        )
        with unless_chosen(spark, get_file_listing_settings(spark)):
            if subdirs is None:
                df = reader.load(path)
            else:
                df = reader.option("basePath", path).load(list(subdirs))
        return self._from_files(
            metadata_filter(df) if metadata_filter else df, all_places
        )

    def read_folders(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read any number of unpartitioned directories as one table."""
        if not paths:
            return self.empty(spark)
        return self._from_files(self._reader(spark).load(list(paths)))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this layout's schema."""
        null_columns = (
            F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields
        )
        return spark.range(0).select(*null_columns).limit(0)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.format).schema(self._file_schema)

    @property
    def _write_options(self) -> Mapping[str, str]:
        return LOSSLESS_WRITE_OPTIONS if self.format == "json" else {}

    @property
    def _spelled_out(self) -> dict[str, str]:
        """Map each string partition column to the column holding its original value when hashed."""
        string_partitions = [
            name for name in self.partitions if self.schema[name].dataType == STRING
        ]
        return {name: f"full_{name}" for name in string_partitions}

    @property
    def _file_schema(self) -> StructType:
        columns = {
            self.stored_as.get(f.name, f.name): f.dataType for f in self.schema.fields
        }
        return build_schema(
            **columns, **dict.fromkeys(self._spelled_out.values(), STRING)
        )

    def _to_files(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        if self.partitions:
            # Write one file per partition, but split skewed partitions across several tasks.
            df = df.hint("rebalance", *self.partitions)
        encoded_columns = {}
        for name, original_col in self._spelled_out.items():
            encoded_columns[name] = _encode_partition_value(F.col(name))
            encoded_columns[original_col] = F.when(
                ~_is_safe_partition_value(F.col(name)), F.col(name)
            )
        return df.withColumns(encoded_columns).withColumnsRenamed(dict(self.stored_as))

    def _from_files(self, df: DataFrame, all_places: bool = False) -> DataFrame:
        for name, original_col in self._spelled_out.items():
            # This equality lets Spark infer the hashed partition from a filter on the original value.
            is_hashed = (F.length(name) == _HASH_LENGTH) & (
                F.sha2(original_col, 256) == F.col(name)
            )
            if all_places:
                df = df.where(F.isnull(original_col) | is_hashed).withColumn(
                    name, F.coalesce(original_col, name)
                )
            else:
                # Each union branch exposes a plain column, so filters on it still prune partitions.
                restored_df = df.where(is_hashed).withColumn(name, F.col(original_col))
                df = df.where(F.isnull(original_col)).union(restored_df)
        columns = (
            F.col(self.stored_as.get(name, name)).alias(name)
            for name in self.schema.names
        )
        return df.select(*columns)


READING_ARCHIVE = TableLayout(schemas.GRADED_READING, "json", PLACE)
ANOMALY_ARCHIVE = TableLayout(
    build_schema(schemas.ANOMALY, year=INT, month=INT),
    "json",
    (*PLACE, "year", "month"),
)
LANDED_HISTORY = TableLayout(
    schemas.HISTORY, "json", PLACE, stored_as={"obs_date": "date"}
)
# Validated daily records with their source message ID. Also readable as LANDED_HISTORY.
LANDED_MESSAGES = TableLayout(
    build_schema(build_schema(message_id=LONG), schemas.DAY),
    "json",
    PLACE,
    stored_as={"obs_date": "date"},
)
DAYS = TableLayout(schemas.DAY)
DETECTION_PROFILE = TableLayout(schemas.DETECTION_PROFILE)
QUARANTINE = TableLayout(build_schema(message_id=LONG, reason=STRING, payload=STRING))


def profile_layout(schema: StructType, by_place: bool) -> TableLayout:
    """Return a profile layout: JSON partitioned by place (easy to browse) or unpartitioned Parquet.

    Each place has only twelve rows, so with many places Parquet is much faster to write and read.
    """
    return TableLayout(schema, "json", PLACE) if by_place else TableLayout(schema)
