"""SQL equivalents of the `ingestion` plans."""

from skytally.plans.shared_sql import (
    ARCHIVE_DAYS,
    HAS_PLACE_KEY,
    JSON_NUMBER_TYPES,
    LIVE_MESSAGES,
    POSITIONS,
    great_circle_km,
    json_number,
    json_numbers,
    json_object,
)

_CURRENT_WEATHER = f"""
current_weather AS (
    SELECT response_id, city, country, asked_latitude, asked_longitude,
           {json_numbers("weather", "temperature", "windspeed", "winddirection")},
           weather->>'time' AS time
    FROM (SELECT *, ({json_object("body")})->'current_weather' AS weather FROM current_responses)
    WHERE json_type(weather) = 'OBJECT'
)"""

_BOTH_TOPICS = """
both_topics AS (
    SELECT 'reading_messages' AS topic, * FROM reading_messages
    UNION ALL SELECT 'history_messages', * FROM history_messages
)"""

_NUMERIC_FIELDS = (
    "['latitude', 'longitude', 'temperature', 'windspeed', 'winddirection']"
)

INGEST_CURRENT_BY_COORDINATE = f"""
WITH {_CURRENT_WEATHER}
SELECT response_id, asked_latitude AS latitude, asked_longitude AS longitude,
       temperature, windspeed, winddirection, time
FROM current_weather WHERE city IS NULL
"""

INGEST_CURRENT_BY_CITY = f"""
WITH {_CURRENT_WEATHER}, {POSITIONS}
SELECT w.response_id, city, country, latitude, longitude,
       temperature, windspeed, winddirection, time
FROM current_weather w JOIN positions USING (country, city)
"""

INGEST_DAILY_ARCHIVE = f"WITH {ARCHIVE_DAYS} SELECT * FROM archive_days"

TOPIC_DUMP = f"""
WITH {_BOTH_TOPICS}
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY arrived_at, message_id) - 1 AS topic_position,
       message_id, payload
FROM both_topics
"""

QUARANTINE_READING_MESSAGES = f"""
WITH {LIVE_MESSAGES},
mistyped AS (
    SELECT message_id FROM (SELECT *, unnest({_NUMERIC_FIELDS}) AS field FROM live_documents)
    WHERE json_type(doc->field) <> 'NULL' AND json_type(doc->field) NOT IN {JSON_NUMBER_TYPES}
)
SELECT message_id,
       CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN mistyped.message_id IS NOT NULL THEN 'bad_type'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason,
       payload
FROM live_messages LEFT JOIN (SELECT DISTINCT * FROM mistyped) mistyped USING (message_id)
WHERE reason IS NOT NULL
"""

RECOVER_QUOTED_NUMBERS = rf"""
WITH {LIVE_MESSAGES},
fields AS (
    SELECT message_id, field, {json_number("doc->field")} AS plain,
           CASE WHEN json_type(doc->field) = 'VARCHAR'
                 AND regexp_full_match(doc->>field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(doc->>field AS DOUBLE))
                THEN (doc->>field)::DOUBLE END AS quoted,
           coalesce(plain, quoted) AS value
    FROM (SELECT *, unnest({_NUMERIC_FIELDS}) AS field FROM live_documents)
)
SELECT message_id,
       max(value) FILTER (field = 'latitude') AS latitude,
       max(value) FILTER (field = 'longitude') AS longitude,
       max(value) FILTER (field = 'temperature') AS temperature,
       max(value) FILTER (field = 'windspeed') AS windspeed,
       max(value) FILTER (field = 'winddirection') AS winddirection,
       count(quoted)::INT AS recovered_fields
FROM fields GROUP BY message_id
"""

MESSAGE_FIELD_CENSUS = f"""
WITH {_BOTH_TOPICS},
fields AS (
    SELECT topic, arrived_at, entry.key AS field_name, entry.type AS kind
    FROM (SELECT *, {json_object("payload")} AS doc FROM both_topics), json_each(doc) entry
    QUALIFY row_number() OVER (PARTITION BY topic, message_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT topic, field_name,
       CASE WHEN kind IN {JSON_NUMBER_TYPES} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM fields GROUP BY ALL
"""

PLACE_LOOKUP = f"""
WITH {POSITIONS}
SELECT country, city, latitude, longitude, response_id, lookups, failed_lookups
FROM (
    SELECT country, city, count(*) AS lookups,
           count(*) - count(results[1].latitude + results[1].longitude) AS failed_lookups
    FROM geocode_responses WHERE {HAS_PLACE_KEY} GROUP BY ALL
) LEFT JOIN positions USING (country, city)
"""

PLACE_NAME_VARIANTS = f"""
SELECT *, first(country) OVER alike AS usual_country, first(city) OVER alike AS usual_city
FROM (
    SELECT country, city, count(*) AS row_count
    FROM (SELECT country, city FROM readings UNION ALL SELECT country, city FROM daily_history)
    WHERE {HAS_PLACE_KEY} GROUP BY ALL
)
WINDOW alike AS (
    PARTITION BY lower(trim(nfc_normalize(country), ' ')), lower(trim(nfc_normalize(city), ' '))
    ORDER BY row_count DESC, country, city ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY count(*) OVER alike > 1
"""

NAME_UNPLACED_READINGS = f"""
WITH {POSITIONS},
unplaced AS (
    SELECT reading_id, latitude, longitude FROM readings
    WHERE city IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
lookups AS (SELECT country, city, count(*) AS lookups FROM geocode_responses GROUP BY ALL),
nearest AS (
    SELECT reading_id, country, city, {great_circle_km("u", "p")} AS distance_km
    FROM unplaced u JOIN positions p ON abs(u.latitude - p.latitude) < 1
    JOIN lookups USING (country, city)
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY round(distance_km, 9), lookups DESC, country, city) = 1
)
SELECT reading_id, country, city, distance_km FROM unplaced LEFT JOIN nearest USING (reading_id)
"""
