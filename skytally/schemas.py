"""Explicit schemas for the input tables, topic messages and stored outputs.

The library never infers a schema. Inference costs an extra pass over the data, turns the
country "007" into the number 7 and drops JSON columns that contain only nulls.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
NUMBER = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields`."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Column groups shared across tables.

PLACE = ("country", "city")
PLACE_MONTH = (*PLACE, "month")
PLACE_DAY = (*PLACE, "obs_date")
COORDINATES = ("latitude", "longitude")
DAY_MEASURES = ("temp_max", "temp_min", "wind_max")

_PLACE_FIELDS = build_schema(city=STRING, country=STRING)
_COORDINATE_FIELDS = build_schema(latitude=NUMBER, longitude=NUMBER)
_LIVE_MEASURE_FIELDS = build_schema(
    temperature=NUMBER, windspeed=NUMBER, winddirection=NUMBER
)
_DAY_MEASURE_FIELDS = build_schema(temp_max=NUMBER, temp_min=NUMBER, wind_max=NUMBER)
_REQUEST_FIELDS = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP, city=STRING, country=STRING
)

# Input tables.

MESSAGE = build_schema(message_id=LONG, arrived_at=TIMESTAMP, payload=STRING)
READING = build_schema(
    build_schema(reading_id=LONG, arrived_at=TIMESTAMP),
    _PLACE_FIELDS,
    _COORDINATE_FIELDS,
    _LIVE_MEASURE_FIELDS,
    event_time=TIMESTAMP,
)
HISTORY = build_schema(
    _PLACE_FIELDS, build_schema(obs_date=STRING), _DAY_MEASURE_FIELDS
)
CURRENT_RESPONSE = build_schema(
    _REQUEST_FIELDS, asked_latitude=STRING, asked_longitude=STRING, body=STRING
)
ARCHIVE_RESPONSE = build_schema(_REQUEST_FIELDS, body=STRING)
GEOCODE_RESPONSE = build_schema(_REQUEST_FIELDS, results=ArrayType(_COORDINATE_FIELDS))

# JSON payloads of the topics.

LIVE_PAYLOAD = build_schema(
    _PLACE_FIELDS, _COORDINATE_FIELDS, _LIVE_MEASURE_FIELDS, time=STRING
)
GRADED_PAYLOAD = build_schema(
    _PLACE_FIELDS,
    _COORDINATE_FIELDS,
    temperature=NUMBER,
    windspeed=NUMBER,
    event_time=TIMESTAMP,
    wind_alert_level=STRING,
    heat_alert_level=STRING,
)
HISTORY_PAYLOAD = build_schema(
    _PLACE_FIELDS, build_schema(date=STRING), _DAY_MEASURE_FIELDS
)
ANOMALY_PAYLOAD = build_schema(
    _PLACE_FIELDS,
    event_time=TIMESTAMP,
    variable=STRING,
    observed_value=NUMBER,
    expected_value=NUMBER,
)

# Output and intermediate schemas shared across jobs.

PLACE_KEY = build_schema(country=STRING, city=STRING)
GRADED_READING = build_schema(build_schema(reading_id=LONG), GRADED_PAYLOAD)
ANOMALY = build_schema(build_schema(reading_id=LONG), ANOMALY_PAYLOAD)
DAY = build_schema(PLACE_KEY, build_schema(obs_date=DATE), _DAY_MEASURE_FIELDS)
PROFILE = build_schema(
    PLACE_KEY,
    month=INT,
    avg_temperature=NUMBER,
    avg_wind_speed=NUMBER,
    alert_probability=NUMBER,
)
DETECTION_PROFILE = build_schema(PROFILE, wind_std=NUMBER)
ENRICHED_PROFILE = build_schema(
    PROFILE,
    temp_std=NUMBER,
    wind_std=NUMBER,
    temp_min=NUMBER,
    temp_max=NUMBER,
    wind_min=NUMBER,
    wind_max=NUMBER,
    temp_median=NUMBER,
    temp_q25=NUMBER,
    temp_q75=NUMBER,
    wind_median=NUMBER,
    wind_q25=NUMBER,
    wind_q75=NUMBER,
)
