"""SQL equivalents of the plans in `live`."""

from skytally.plans.history_sql import DEDUPE_HISTORY
from skytally.plans.ingestion_sql import QUARANTINE_READING_MESSAGES
from skytally.plans.readings_sql import READINGS_TO_DAILY
from skytally.plans.shared_sql import (
    HAS_PLACE_KEY,
    HEAT_LEVEL,
    HISTORY,
    LEVELS,
    LIVE_MESSAGES,
    WIND_LEVEL,
    anomaly_flags_sql,
)

_ALERT_COUNTS = """
    count(*) FILTER (windspeed IS NULL OR windspeed >= 10) AS wind_alerts,
    count(*) FILTER (temperature IS NULL OR temperature >= 25) AS heat_alerts"""

_WINDOW_ENTRIES = """
entries AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM readings WHERE event_time IS NOT NULL
)"""

_WINDOW_AGGREGATES = f"""
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, latitude, longitude,
    count(*) AS reading_count, {_ALERT_COUNTS}, avg(temperature) AS avg_temperature,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature"""

_WINDOWS = f"{_WINDOW_ENTRIES}, windows AS (SELECT {_WINDOW_AGGREGATES} FROM entries GROUP BY ALL)"

_HAZARDS = f"""
hazards AS (
    SELECT * FROM (
        SELECT *, 'wind' AS hazard, windspeed AS value, {WIND_LEVEL} AS level FROM readings
        UNION ALL SELECT *, 'heat', temperature, {HEAT_LEVEL} FROM readings
    )
    WHERE {HAS_PLACE_KEY} AND event_time IS NOT NULL AND value IS NOT NULL
)"""

STREAM_ALERT_GRADING = f"""
WITH {LIVE_MESSAGES}
SELECT message_id, city, country, latitude, longitude, temperature, windspeed, event_time, {LEVELS}
FROM live_messages
"""

STREAM_READING_ARCHIVE = f"""
SELECT reading_id, nullif(city, '') AS city, nullif(country, '') AS country, latitude, longitude,
       temperature, windspeed, date_trunc('millisecond', event_time) AS event_time, {LEVELS}
FROM readings
"""

STREAM_DEDUP_READINGS = """
SELECT reading_id, country, city, latitude, longitude, event_time, temperature, windspeed
FROM readings WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, city, latitude, longitude, event_time ORDER BY arrived_at, reading_id) = 1
"""

STREAM_SLIDING_AGGREGATES = f"""
WITH {_WINDOWS}
SELECT window_start, window_end, latitude, longitude,
       reading_count AS total_wind_alerts, reading_count AS total_heat_alerts,
       wind_alerts, heat_alerts, avg_temperature, min_temperature, max_temperature
FROM windows
"""

# A stored table is processed as a single batch, so no reading is dropped as late data.
# A late reading is dropped from windows closed by the watermark of an earlier week of arrivals.
STREAM_CLOSED_WINDOWS = f"""
WITH {_WINDOW_ENTRIES},
slices AS (
    SELECT slice, max(newest) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 1 HOUR AS closed_until
    FROM (
        SELECT floor(epoch(arrived_at) / 604800) AS slice, max(event_time) AS newest
        FROM readings GROUP BY ALL
    )
)
SELECT {_WINDOW_AGGREGATES}
FROM entries JOIN slices ON slice = floor(epoch(arrived_at) / 604800)
WHERE coalesce(window_start + INTERVAL 5 MINUTE > closed_until, true)
  AND window_start + INTERVAL 65 MINUTE <= (SELECT max(event_time) FROM readings)
GROUP BY ALL
"""

STREAM_CURRENT_CONDITIONS = f"""
SELECT country, city, reading_id, event_time, temperature, windspeed, {LEVELS}
FROM readings WHERE {HAS_PLACE_KEY} AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, city ORDER BY event_time DESC, arrived_at DESC, reading_id DESC) = 1
"""

STREAM_COUNTRY_ALERT_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, country, count(*) AS reading_count,
       count(*) FILTER (wind_alert_level = 'level_1') AS wind_level_1,
       count(*) FILTER (wind_alert_level = 'level_2') AS wind_level_2,
       count(*) FILTER (heat_alert_level = 'level_1') AS heat_level_1,
       count(*) FILTER (heat_alert_level = 'level_2') AS heat_level_2,
       count(*) FILTER (windspeed IS NULL OR temperature IS NULL) AS unmeasured
FROM (SELECT *, {LEVELS} FROM readings WHERE event_time IS NOT NULL)
GROUP BY ALL
"""

STREAM_ALERT_EPISODES = f"""
WITH {_HAZARDS},
alerts AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY country, city, hazard ORDER BY event_time) + INTERVAL 30 MINUTE AS after_pause
    FROM hazards WHERE level = 'level_2'
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY country, city, hazard ORDER BY event_time) AS episode
    FROM alerts
)
SELECT country, city, hazard, min(event_time) AS episode_start, max(event_time) AS episode_end,
       count(*) AS reading_count, max(value) AS peak_value
FROM numbered GROUP BY country, city, hazard, episode
"""

STREAM_ALERT_LEVEL_CHANGES = f"""
WITH {_HAZARDS},
accepted AS (
    SELECT * FROM hazards
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY country, city, hazard ORDER BY arrived_at, reading_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT reading_id, hazard, country, city, event_time,
       lag(level) OVER (
           PARTITION BY country, city, hazard ORDER BY arrived_at, reading_id) AS old_level,
       level AS new_level, value AS observed_value
FROM accepted QUALIFY old_level <> new_level
"""

STREAM_RECORD_BREAKERS = f"""
WITH {HISTORY},
matched AS (
    SELECT * FROM (SELECT *, month(event_time) AS month FROM readings)
    JOIN (
        SELECT country, city, month,
               max(temp_max) AS hottest, min(temp_min) AS coldest, max(wind_max) AS windiest
        FROM history GROUP BY ALL
    ) USING (country, city, month)
)
SELECT reading_id, 'hottest' AS record_kind, country, city, event_time,
       temperature AS observed_value, hottest AS record_value
FROM matched WHERE temperature > hottest
UNION ALL SELECT reading_id, 'coldest', country, city, event_time, temperature, coldest
FROM matched WHERE temperature < coldest
UNION ALL SELECT reading_id, 'windiest', country, city, event_time, windspeed, windiest
FROM matched WHERE windspeed > windiest
"""

STREAM_FEED_OUTAGES = f"""
WITH silences AS (
    SELECT country, city, arrived_at AS last_seen,
           lead(arrived_at) OVER (PARTITION BY country, city ORDER BY arrived_at) AS resumed_at,
           (SELECT max(arrived_at) FROM readings) AS last_arrival
    FROM readings WHERE {HAS_PLACE_KEY}
)
SELECT country, city, last_seen, resumed_at,
       (epoch_us(coalesce(resumed_at, last_arrival)) - epoch_us(last_seen)) // 1000000
           AS silent_seconds
FROM silences WHERE coalesce(resumed_at, last_arrival) > last_seen + INTERVAL 1 HOUR
"""

SPEED_LAYER_RUN = f"""
WITH {HISTORY}, {LIVE_MESSAGES}
SELECT nullif(country, '') AS country, nullif(city, '') AS city, count(*) AS archived,
       {_ALERT_COUNTS}, date_trunc('millisecond', max(event_time)) AS last_event_time,
       count(*) FILTER (variable = 'temperature') AS temperature_anomalies,
       count(*) FILTER (variable = 'wind') AS wind_anomalies,
       count(*) FILTER (variable = 'alert') AS alert_anomalies
FROM {anomaly_flags_sql("live_messages")} GROUP BY 1, 2
"""

SERVING_LAYER_RUN = f"""
SELECT country, city, obs_date, temp_max, temp_min, wind_max,
       CASE list_count([temp_max, temp_min, wind_max])
           WHEN 0 THEN 'none' WHEN landed THEN 'history' ELSE if(landed = 0, 'live', 'mixed')
       END AS source,
       hours_covered
FROM (
    SELECT country, city, obs_date, coalesce(h.temp_max, l.temp_max) AS temp_max,
           coalesce(h.temp_min, l.temp_min) AS temp_min,
           coalesce(h.wind_max, l.wind_max) AS wind_max,
           list_count([h.temp_max, h.temp_min, h.wind_max]) AS landed,
           coalesce(hours_covered, 0) AS hours_covered
    FROM ({DEDUPE_HISTORY}) h FULL JOIN ({READINGS_TO_DAILY}) l USING (country, city, obs_date)
)
"""

STREAM_TOPIC_MONITOR = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS message_count,
       count(*) - count(reason) AS accepted, count(*) FILTER (reason = 'empty') AS empty_payload,
       count(*) FILTER (reason = 'not_object') AS not_object,
       count(*) FILTER (reason = 'bad_type') AS bad_type,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(reason) / count(*) AS malformed_share
FROM (
    SELECT reason, date_trunc('minute', arrived_at) - to_minutes(unnest(range(5))) AS window_start
    FROM reading_messages LEFT JOIN ({QUARANTINE_READING_MESSAGES}) USING (message_id)
)
GROUP BY ALL
"""
