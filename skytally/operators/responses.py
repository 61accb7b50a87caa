"""Parse stored weather API responses into rows for the live and history topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from skytally.operators.lookups import Lookup
from skytally.operators.messages import to_messages, with_parsed_json
from skytally.schemas import (
    COORDINATES,
    DAY_MEASURES,
    NUMBER,
    PLACE,
    STRING,
    build_schema,
)

# Maps each daily measure column to its API field name.
_DAILY_ARRAYS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "wind_max": "windspeed_10m_max",
}
_CURRENT_WEATHER_SCHEMA = build_schema(
    temperature=NUMBER, windspeed=NUMBER, winddirection=NUMBER, time=STRING
)
_DAILY_SCHEMA = build_schema(
    time=ArrayType(STRING), **dict.fromkeys(_DAILY_ARRAYS.values(), ArrayType(NUMBER))
)

# A history message ID packs the response ID with the day index, which takes this many low bits.
_DAY_INDEX_BITS = 20


def _with_current_weather(responses: DataFrame) -> DataFrame:
    """Parse the current weather into a `weather` struct and drop responses without it."""
    parsed = with_parsed_json(
        responses, "body", build_schema(current_weather=_CURRENT_WEATHER_SCHEMA)
    )
    with_weather = parsed.withColumn("weather", F.col("content.current_weather"))
    return with_weather.where(F.col("weather").isNotNull())


def parse_coordinate_responses(responses: DataFrame) -> DataFrame:
    """Parse usable responses to coordinate requests into observations at the requested coordinates."""
    return _with_current_weather(responses.where(F.col("city").isNull())).select(
        "response_id",
        "fetched_at",
        F.col("asked_latitude").alias("latitude"),
        F.col("asked_longitude").alias("longitude"),
        "weather.*",
    )


def parse_city_responses(responses: DataFrame, positions: DataFrame) -> DataFrame:
    """Parse usable responses for places in `positions` into observations at those coordinates."""
    observations = _with_current_weather(responses).select(
        *PLACE, "response_id", "fetched_at", "weather"
    )
    lookup = Lookup(positions.select(*PLACE, *COORDINATES), PLACE)
    return lookup.join(observations, salt_by="response_id").select(
        "response_id", "fetched_at", "city", "country", *COORDINATES, "weather.*"
    )


def to_live_messages(observations: DataFrame) -> DataFrame:
    """Convert observations to messages for the live topic."""
    fields = observations.drop("response_id", "fetched_at").columns
    return to_messages(
        observations, *fields, message_id="response_id", arrived_at="fetched_at"
    )


def parse_archive_responses(responses: DataFrame, positions: DataFrame) -> DataFrame:
    """Explode archive responses for the places in `positions` into one row per date.

    The date array determines the row count: shorter measure arrays are padded with nulls and
    longer ones are truncated.
    """
    matched = Lookup(positions.select(*PLACE), PLACE).join(
        responses, salt_by="response_id"
    )
    parsed = with_parsed_json(matched, "body", build_schema(daily=_DAILY_SCHEMA))
    dates = F.col("content.daily.time")
    measures = (
        _parse_daily_array(field_name).alias(name)
        for name, field_name in _DAILY_ARRAYS.items()
    )
    days = F.slice(
        F.arrays_zip(dates.alias("obs_date"), *measures), 1, F.array_size(dates)
    )
    request_columns = ("response_id", "fetched_at", "city", "country")
    return parsed.select(
        *request_columns, F.posexplode(days).alias("day_index", "day")
    ).select("response_id", "fetched_at", "day_index", "city", "country", "day.*")


def _parse_daily_array(field_name: str) -> Column:
    """Parse a daily measure array from a response, returning an empty array if it is missing.

    One non-numeric element makes a typed array null, so such responses are parsed element by element.
    """
    variants = F.from_json(
        "body",
        build_schema(daily=build_schema(**{field_name: ArrayType(VariantType())})),
    )
    cast_elements = F.transform(
        variants["daily"][field_name],
        lambda element: F.when(
            ~F.schema_of_variant(element).isin("STRING", "BOOLEAN"),
            element.try_cast("double"),
        ),
    )
    values = F.when(F.col("mistyped"), cast_elements).otherwise(
        F.col("content.daily")[field_name]
    )
    return F.coalesce(values, F.array().cast("array<double>"))


def history_messages(daily_rows: DataFrame) -> DataFrame:
    """Convert daily archive rows to messages for the history topic. IDs are stable across resends."""
    return to_messages(
        daily_rows,
        "city",
        "country",
        F.col("obs_date").alias("date"),
        *DAY_MEASURES,
        message_id=F.shiftleft("response_id", _DAY_INDEX_BITS).bitwiseOR(
            F.col("day_index")
        ),
        arrived_at="fetched_at",
    )
