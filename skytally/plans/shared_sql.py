"""Shared SQL expressions and common table expressions (CTEs).

The queries use the DuckDB dialect. They expect the input tables to be registered as views and the
time zone to be UTC, and they favour readability over performance.
"""

HAS_PLACE_KEY = "country <> '' AND city <> ''"
IS_ALERT = "coalesce(temp_max >= 25 OR wind_max >= 20, false)"
PROFILE_MEANS = f"""
    avg(temp_max) AS avg_temperature, avg(wind_max) AS avg_wind_speed,
    avg({IS_ALERT}::INT) AS alert_probability"""
IS_VALID_TEMPERATURE = "avg_temperature BETWEEN -50 - 1e-9 AND 60 + 1e-9"
IS_VALID_WIND = "avg_wind_speed BETWEEN -1e-9 AND 60 + 1e-9"
IS_VALID_PROFILE = f"{IS_VALID_TEMPERATURE} AND {IS_VALID_WIND}"
WIND_LEVEL = """
    CASE WHEN windspeed < 10 THEN 'level_0' WHEN windspeed <= 20 THEN 'level_1'
         ELSE 'level_2' END"""
HEAT_LEVEL = """
    CASE WHEN temperature < 25 THEN 'level_0' WHEN temperature <= 35 THEN 'level_1'
         ELSE 'level_2' END"""
LEVELS = f"{WIND_LEVEL} AS wind_alert_level, {HEAT_LEVEL} AS heat_alert_level"
JSON_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a yyyy-MM-dd date, or NULL if it is invalid."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
             THEN try_cast({expr} AS DATE) END"""


def json_object(expr: str) -> str:
    """Return SQL that casts `expr` to JSON, or NULL if it is not a valid JSON object."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END"


def json_number(expr: str) -> str:
    """Return SQL that casts a JSON value to DOUBLE, or NULL if it is not numeric."""
    return (
        f"CASE WHEN json_type({expr}) IN {JSON_NUMBER_TYPES} THEN ({expr})::DOUBLE END"
    )


def json_numbers(document: str, *fields: str) -> str:
    """Return a select list that extracts the numeric `fields` from a JSON object."""
    return ", ".join(
        json_number(f"{document}->'{name}'") + f" AS {name}" for name in fields
    )


def great_circle_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the coordinates of two table aliases."""
    return f"""
        2 * 6371 * asin(least(1, sqrt(
            sin(radians({right}.latitude - {left}.latitude) / 2) ^ 2
            + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
            * sin(radians({right}.longitude - {left}.longitude) / 2) ^ 2)))"""


HISTORY = f"""
all_history AS (
    SELECT nullif(country, '') AS country, nullif(city, '') AS city, day AS obs_date,
           year(day)::INT AS year, month(day)::INT AS month, temp_max, temp_min, wind_max
    FROM (SELECT *, {parse_date_sql("obs_date")} AS day FROM daily_history)
),
history AS (SELECT * FROM all_history WHERE {HAS_PLACE_KEY} AND obs_date IS NOT NULL)"""

DAY_VALUES = f"""{HISTORY},
day_values AS (
    UNPIVOT (
        SELECT country, city, obs_date,
               max(temp_max) AS temp_max, min(temp_min) AS temp_min, max(wind_max) AS wind_max
        FROM history GROUP BY ALL
    ) ON temp_max, temp_min, wind_max INTO NAME measure VALUE value
)"""

HIGHS = f"""{HISTORY},
highs AS (
    SELECT *, high - avg(high) OVER (PARTITION BY country, city, month) AS excess
    FROM (
        SELECT country, city, obs_date, month, max(temp_max) AS high
        FROM history WHERE temp_max BETWEEN -50 AND 60 GROUP BY ALL
    )
)"""

POSITIONS = f"""
positions AS (
    SELECT country, city, results[1].latitude AS latitude, results[1].longitude AS longitude,
           response_id
    FROM geocode_responses
    WHERE {HAS_PLACE_KEY} AND results[1].latitude IS NOT NULL AND results[1].longitude IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, city ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

LIVE_MESSAGES = rf"""
live_documents AS (SELECT *, {json_object("payload")} AS doc FROM reading_messages),
live_messages AS (
    SELECT message_id, message_id AS reading_id, arrived_at, payload, doc,
           doc->>'city' AS city, doc->>'country' AS country,
           {json_numbers("doc", "latitude", "longitude", "temperature", "windspeed")},
           CASE WHEN regexp_full_match(doc->>'time',
                    '\d{{4}}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?')
                THEN try_cast(regexp_replace(doc->>'time', '(T\d\d:\d\d)([^:]|$)', '\1:00\2')
                              AS TIMESTAMPTZ) END AS event_time
    FROM live_documents
)"""

SENT_HISTORY = f"""
sent_rows AS (
    SELECT message_id, arrived_at, doc->>'city' AS city, doc->>'country' AS country,
           doc->>'date' AS date, {json_numbers("doc", "temp_max", "temp_min", "wind_max")}
    FROM (SELECT *, {json_object("payload")} AS doc FROM history_messages)
),
sent_days AS (
    SELECT * FROM (SELECT *, {parse_date_sql("date")} AS obs_date FROM sent_rows)
    WHERE {HAS_PLACE_KEY} AND obs_date IS NOT NULL
)"""

ARCHIVE_DAYS = f"""{POSITIONS},
archive_arrays AS (
    SELECT response_id, city, country, doc->>'$.daily.time[*]' AS dates,
           doc->'$.daily.temperature_2m_max[*]' AS highs,
           doc->'$.daily.temperature_2m_min[*]' AS lows,
           doc->'$.daily.windspeed_10m_max[*]' AS winds
    FROM (SELECT *, {json_object("body")} AS doc FROM archive_responses)
    SEMI JOIN positions USING (country, city)
),
archive_days AS (
    SELECT response_id, day_index::INT AS day_index, city, country, obs_date,
           {json_number("high")} AS temp_max, {json_number("low")} AS temp_min,
           {json_number("wind")} AS wind_max
    FROM (
        SELECT response_id, city, country, unnest(range(len(dates))) AS day_index,
               unnest(dates) AS obs_date, unnest(highs) AS high, unnest(lows) AS low,
               unnest(winds) AS wind
        FROM archive_arrays
    )
    WHERE day_index IS NOT NULL
)"""


def anomaly_flags_sql(readings: str = "readings", history: str = "history") -> str:
    """Return a subquery joining `readings` to the profile from `history`, with anomaly flags."""
    return f"""(
        SELECT *,
               CASE variable WHEN 'temperature' THEN temperature WHEN 'wind' THEN windspeed
                   END AS observed_value,
               CASE variable WHEN 'temperature' THEN avg_temperature WHEN 'wind' THEN avg_wind_speed
                   ELSE alert_probability END AS expected_value
        FROM (
            SELECT r.*, p.* EXCLUDE (country, city, month), p.month IS NOT NULL AS matched,
                   abs(temperature - avg_temperature) > 5 + 1e-9 AS temp_anomaly,
                   windspeed > avg_wind_speed + 2 * wind_std + 1e-9 AS wind_anomaly,
                   alert_probability < 0.2 - 1e-9 AND (windspeed IS NULL OR windspeed >= 10)
                       AS alert_anomaly,
                   CASE WHEN temp_anomaly THEN 'temperature' WHEN wind_anomaly THEN 'wind'
                        WHEN alert_anomaly THEN 'alert' END AS variable
            FROM {readings} r
            LEFT JOIN (
                SELECT country, city, month, {PROFILE_MEANS}, stddev_samp(wind_max) AS wind_std
                FROM {history} GROUP BY ALL HAVING {IS_VALID_PROFILE}
            ) p ON r.country = p.country AND r.city = p.city AND month(r.event_time) = p.month
        )
    )"""
