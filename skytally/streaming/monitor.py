"""Monitor message volume and the malformed message rate on the raw live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import SECONDS_PER_DAY, time_bucket
from skytally.operators.messages import validate_live_messages
from skytally.operators.windows import WINDOW_LENGTH, WINDOW_SLIDE
from skytally.schemas import TIMESTAMP, LONG, NUMBER, build_schema
from skytally.sources.layouts import TableLayout
from skytally.sources.versioned import VersionedTable
from skytally.streaming.running import StreamRun

# Maps each quarantine reason to its count column.
_ERROR_COLUMNS = {
    "empty": "empty_payload",
    "not_object": "not_object",
    "bad_type": "bad_type",
    "bad_time": "bad_time",
}
_COUNT_FIELDS = dict.fromkeys(
    ("message_count", "accepted", *_ERROR_COLUMNS.values()), LONG
)
_TRAFFIC_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    **_COUNT_FIELDS,
    malformed_share=NUMBER,
)


def traffic_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table for `start_monitor`."""
    day = time_bucket("window_start", SECONDS_PER_DAY)
    return VersionedTable(
        spark, path, TableLayout(_TRAFFIC_SCHEMA), ["window_start"], day
    )


def start_monitor(
    messages: DataFrame,
    table: VersionedTable | None,
    run: StreamRun,
    lateness: str | None = None,
) -> StreamingQuery:
    """Print the sliding arrival-time windows each batch updates, upserting into `table` if given.

    `lateness` sets a watermark that evicts a window's state that long after the window ends.
    """
    if lateness:
        messages = messages.withWatermark("arrived_at", lateness)
    reason = F.col("reason")
    windowed_counts = (
        validate_live_messages(messages)
        .groupBy(F.window("arrived_at", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(reason.isNull()).alias("accepted"),
            *(
                F.count_if(reason == error).alias(name)
                for error, name in _ERROR_COLUMNS.items()
            ),
            (F.count(reason) / F.count("*")).alias("malformed_share"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select(_TRAFFIC_SCHEMA.names)
    )
    return (
        run.update_table(windowed_counts, table, echo=True)
        if table
        else run.show(windowed_counts, "update")
    )
