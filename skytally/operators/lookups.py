"""Joins between a large, skewed table or stream and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skytally.functions.numbers import total
from skytally.schemas import BINARY, STRING
from skytally.session import parse_byte_size
from skytally.sources.scratch import materialize_with_metric

NUM_SALT_BUCKETS = 16

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if turned off."""
    return parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        content_bytes = total(
            [_estimate_value_bytes(value[f.name], f.dataType) for f in data_type.fields]
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif data_type in (STRING, BINARY):
        content_bytes = F.octet_length(value)
    else:
        return F.lit(_FIELD_BYTES)
    return _FIELD_BYTES + F.coalesce(content_bytes, F.lit(0))


def _estimate_row_bytes(table: DataFrame) -> Column:
    field_sizes = (
        _estimate_value_bytes(F.col(f.name), f.dataType) for f in table.schema.fields
    )
    return total([F.lit(_ROW_OVERHEAD_BYTES), *field_sizes])


class Lookup:
    """A lookup table, materialized and sized once, for joins with much larger DataFrames.

    Lookups such as the seasonal profile grow with the number of places, so the table is broadcast
    only if its estimated size is within the session's broadcast threshold. Larger tables use a
    sort-merge join. Because the table is materialized, both join inputs come directly from a
    shuffle, which adaptive query execution requires to split a skewed key across tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, self.size_bytes = materialize_with_metric(
            table, F.sum(_estimate_row_bytes(table))
        )
        self.is_small = self.size_bytes <= get_broadcast_threshold(table.sparkSession)

    def join(
        self, df: DataFrame, how: str = "inner", salt_by: str | None = None
    ) -> DataFrame:
        """Join `df` with the lookup; `how` is "inner", "left", "left_semi" or "left_anti".

        `salt_by` names an evenly distributed column of `df` used to salt a sort-merge join. Salting
        spreads each key across `NUM_SALT_BUCKETS` buckets up front, at the cost of replicating the
        lookup once per bucket. It pays off when a key has hundreds of rows, so it is skipped for
        streams, whose micro-batches have too few rows per key.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        if salt_by is None or df.isStreaming:
            return df.join(self.table.hint("merge"), self.keys, how)
        salted = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALT_BUCKETS)))
        replicated = self.table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "salt"], how).drop(
            "salt"
        )
