"""Incremental ingestion of the history topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.messages import validate_history_messages
from skytally.sources import layouts
from skytally.streaming.running import StreamRun


def start_landing(
    messages: DataFrame, path: str, quarantine_path: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append each new message with a place and a valid date to `path`, and quarantine the rest.

    A rerun with the same checkpoint skips messages that were already processed.
    """
    is_valid = F.col("reason").isNull()
    validated_df = validate_history_messages(messages).withColumn(
        "payload", F.when(~is_valid, F.col("payload"))
    )
    return run.share(
        validated_df,
        to_history=lambda df: layouts.LANDED_MESSAGES.sink(df.where(is_valid), path),
        to_quarantine=lambda df: layouts.QUARANTINE.sink(
            df.where(~is_valid), quarantine_path
        ),
    )
