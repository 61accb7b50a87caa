"""JSON message parsing and serialization. All functions support batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from skytally import schemas
from skytally.functions import ColumnOrName, as_column, with_pushdown_barrier
from skytally.functions.json_text import (
    parse_decimal,
    unwrap_json_object,
    to_json_object,
    parse_wrapped_json,
)
from skytally.functions.numbers import count_true
from skytally.functions.places import has_place
from skytally.functions.times import parse_iso_timestamp, parse_iso_date
from skytally.schemas import NUMBER, STRING, build_schema

LIVE_NUMERIC_FIELDS = tuple(
    f.name for f in schemas.LIVE_PAYLOAD.fields if f.dataType == NUMBER
)

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def with_parsed_json(
    df: DataFrame, json_column: str, schema: StructType | MapType
) -> DataFrame:
    """Parse `json_column` into a `content` column and a `mistyped` flag.

    `content` is null unless the input is a single complete JSON object. A field that does not match
    its declared type becomes null and sets `mistyped`; the other fields are unaffected.
    """
    wrapped = df.withColumn(
        "frame", with_pushdown_barrier(parse_wrapped_json(json_column, schema))
    )
    wrapper = F.col("frame")
    columns = {
        "content": unwrap_json_object(wrapper, json_column, schema),
        "mistyped": wrapper["fault"].isNotNull(),
    }
    return wrapped.withColumns(columns).drop("frame")


def parse_payloads(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add a column per `schema` field, plus `is_object` and `mistyped`. No message is dropped."""
    parsed = with_parsed_json(messages, "payload", schema)
    is_object = F.col("content").isNotNull().alias("is_object")
    return parsed.select(*messages.columns, "content.*", is_object, "mistyped")


def to_messages(
    df: DataFrame,
    *fields: ColumnOrName,
    message_id: ColumnOrName = "reading_id",
    arrived_at: ColumnOrName = "arrived_at",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Serialize each row's `fields` as a JSON message, passing through the `keep` columns."""
    return df.select(
        as_column(message_id).alias("message_id"),
        as_column(arrived_at).alias("arrived_at"),
        to_json_object(*fields).alias("payload"),
        *keep,
    )


def parse_live(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse live topic messages into readings, using the message ID as `reading_id`.

    Quoted numbers become null unless `lenient` is set. Pollers that query by coordinate send quoted
    coordinates, so strict parsing loses their position. Lenient parsing adds `recovered_fields`.
    """
    parsed = parse_payloads(messages, schemas.LIVE_PAYLOAD)
    if lenient:
        parsed = _recover_quoted_numbers(parsed)
    return parsed.withColumns(
        {"reading_id": F.col("message_id"), "event_time": parse_iso_timestamp("time")}
    )


def _recover_quoted_numbers(parsed: DataFrame) -> DataFrame:
    """Recover quoted numbers by reparsing the few mistyped messages with a string schema."""
    string_fields = F.from_json(
        "payload", build_schema(**dict.fromkeys(LIVE_NUMERIC_FIELDS, STRING))
    )
    reparsed = parsed.withColumn(
        "texts", F.when(F.col("is_object") & F.col("mistyped"), string_fields)
    )
    recovered = {
        name: F.when(F.col(name).isNull(), parse_decimal(f"texts.{name}"))
        for name in LIVE_NUMERIC_FIELDS
    }
    numeric_columns = {
        name: F.coalesce(name, number) for name, number in recovered.items()
    }
    recovered_count = count_true(number.isNotNull() for number in recovered.values())
    return reparsed.withColumns(
        {**numeric_columns, "recovered_fields": recovered_count}
    ).drop("texts")


def _parse_error_reason() -> Column:
    """Start a `when` chain with the parse errors common to all message types."""
    is_blank = F.coalesce(F.trim("payload"), F.lit("")) == ""
    return F.when(is_blank, "empty").when(~F.col("is_object"), "not_object")


def validate_live_messages(messages: DataFrame) -> DataFrame:
    """Parse live messages and add the first matching quarantine `reason`, or null if valid."""
    reason = (
        _parse_error_reason()
        .when(F.col("mistyped"), "bad_type")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return parse_live(messages).withColumn("reason", reason)


def parse_history(messages: DataFrame) -> DataFrame:
    """Parse history topic messages into rows, leaving `obs_date` as an unvalidated string."""
    return parse_payloads(messages, schemas.HISTORY_PAYLOAD).withColumnRenamed(
        "date", "obs_date"
    )


def validate_history_messages(messages: DataFrame) -> DataFrame:
    """Parse history messages and add the first matching quarantine `reason`, or null if valid."""
    parsed = parse_history(messages).withColumn("obs_date", parse_iso_date("obs_date"))
    reason = (
        _parse_error_reason()
        .when(~has_place(), "no_place")
        .when(F.col("obs_date").isNull(), "bad_date")
    )
    return parsed.withColumn("reason", reason)


def count_field_types(messages: DataFrame) -> DataFrame:
    """Count the messages of each `topic` by top-level field and JSON type.

    A duplicate key within a payload is counted once, using its last value.
    """
    # Prefix every JSON string with "s", since 5 and "5" are identical once parsed as strings.
    prefixed = messages.withColumn(
        "payload", F.regexp_replace("payload", _JSON_STRING_PATTERN, '"s$1"')
    )
    parsed = with_parsed_json(prefixed, "payload", MapType(STRING, STRING))

    keys = F.map_keys("content")
    entries = F.map_entries("content")
    num_keys = F.array_size(keys)
    deduplicated_entries = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
        == num_keys - i,
    )
    has_duplicate_keys = F.array_size(F.array_distinct(keys)) < num_keys
    fields = parsed.select(
        "topic",
        "arrived_at",
        F.inline(F.when(has_duplicate_keys, deduplicated_entries).otherwise(entries)),
    )

    first_char = F.substring("value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    field_name = F.substr("key", F.lit(2)).alias("field_name")
    return fields.groupBy("topic", field_name, json_type.alias("json_type")).agg(
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
