"""Grading of readings with wind and heat alert levels. Supports batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.functions.times import truncate_to_millis
from skytally.functions.weather import ALERT_SCALES, AlertScale
from skytally.operators.messages import parse_payloads, to_messages


def with_alert_levels(
    readings: DataFrame, scales: Sequence[AlertScale] = ALERT_SCALES
) -> DataFrame:
    """Add `wind_alert_level` and `heat_alert_level`."""
    return readings.withColumns({scale.column: scale.level() for scale in scales})


def graded_readings(
    source: DataFrame, fields: Sequence[str] = tuple(schemas.GRADED_PAYLOAD.names)
) -> DataFrame:
    """Return graded readings from either the graded topic's JSON messages or typed readings.

    For messages, only the given `fields` are parsed. Existing alert levels are preserved because
    they may have been computed with different scales.
    """
    if "payload" in source.columns and "temperature" not in source.columns:
        pruned_schema = StructType(
            [field for field in schemas.GRADED_READING if field.name in fields]
        )
        parsed = parse_payloads(source, pruned_schema)
        return parsed.select(
            F.col("message_id").alias("reading_id"), *pruned_schema.names, "arrived_at"
        )
    return with_alert_levels(
        source, [scale for scale in ALERT_SCALES if scale.column not in source.columns]
    )


def to_graded_messages(graded: DataFrame) -> DataFrame:
    """Serialize graded readings as messages for the graded topic."""
    return to_messages(graded, *schemas.GRADED_PAYLOAD.names)


def to_archive_format(source: DataFrame) -> DataFrame:
    """Grade readings and truncate their event times to milliseconds for archiving."""
    return graded_readings(source).withColumn(
        "event_time", truncate_to_millis("event_time")
    )
