"""Jobs that process entire raw topics: ordered export and quarantine."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally import schemas
from skytally.operators.messages import validate_live_messages
from skytally.operators.sequences import preceding_rows_window
from skytally.schemas import LONG, STRING, build_schema
from skytally.sources import layouts
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import materialize

_ARRIVAL_ORDER_COLUMNS = ("arrived_at", "message_id")
_EXPORT_LAYOUT = TableLayout(
    build_schema(build_schema(topic=STRING, topic_position=LONG), schemas.MESSAGE),
    partitions=("topic",),
)


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union messages from multiple topics, adding a `topic` column with the source topic's name."""
    topic_dfs = (
        messages.withColumn("topic", F.lit(name)) for name, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def export_in_order(topics: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write each topic to a new partition `path/topic=<name>` in arrival order, and read it back.

    Order is preserved across files sorted by name. `topic_position` is a zero-based index per
    topic: messages are range-partitioned, sorted and numbered locally, then offset by the row
    counts of preceding partitions. Each task processes only its own range.
    """
    sort_cols = ("topic", *_ARRIVAL_ORDER_COLUMNS)
    sorted_df = (
        union_topics(topics)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    # Range boundaries are sampled, so materialize to keep row IDs consistent across both uses.
    numbered_df = materialize(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = numbered_df.groupBy("topic", "range").agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    preceding_count = F.sum("size").over(
        preceding_rows_window(Window.partitionBy("topic").orderBy("range"))
    )
    offsets = partition_stats.withColumn(
        "shift", F.coalesce(preceding_count, F.lit(0)) - F.col("first_serial")
    )
    # Safe to broadcast: one offset per topic and shuffle partition, regardless of message count.
    export_df = (
        numbered_df.join(F.broadcast(offsets), ["topic", "range"])
        .withColumn("topic_position", F.col("serial") + F.col("shift"))
        .select(*_EXPORT_LAYOUT.schema.names)
        .sortWithinPartitions("topic", "topic_position")
    )
    export_df.write.partitionBy("topic").parquet(path)
    return _EXPORT_LAYOUT.read(numbered_df.sparkSession, path)


def quarantine_live(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split live messages into typed readings and quarantined rows; write and read back both.

    A single write creates the partitions `path/outcome=accepted` and `path/outcome=quarantined`,
    so each message is parsed once and ends up in exactly one of them.
    """
    is_valid = F.col("reason").isNull()
    output_schemas = {
        "accepted": schemas.READING,
        "quarantined": layouts.QUARANTINE.schema,
    }
    validated_df = validate_live_messages(messages).withColumn(
        "outcome", F.when(is_valid, "accepted").otherwise("quarantined")
    )
    columns = (
        F.when(F.col("outcome") == outcome, F.col(name)).alias(name)
        for outcome, schema in output_schemas.items()
        for name in schema.names
    )
    validated_df.select("outcome", *columns).write.partitionBy("outcome").parquet(path)
    accepted_df, quarantined_df = (
        TableLayout(build_schema(schema, outcome=STRING), partitions=("outcome",))
        .read(messages.sparkSession, path)
        .where(F.col("outcome") == outcome)
        .drop("outcome")
        for outcome, schema in output_schemas.items()
    )
    return accepted_df, quarantined_df
