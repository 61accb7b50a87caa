"""SQL equivalents of the plans in `readings`."""

from skytally.plans.shared_sql import HAS_PLACE_KEY, HISTORY

_IS_LATEST_POLL = """row_number() OVER (
    PARTITION BY country, city, event_time ORDER BY arrived_at DESC, reading_id DESC) = 1"""

ARCHIVE_COMPACTION = """
SELECT nullif(country, '') AS country, nullif(city, '') AS city, count(*) AS reading_count,
       count(DISTINCT reading_id) AS distinct_ids,
       date_trunc('millisecond', min(event_time)) AS first_event,
       date_trunc('millisecond', max(event_time)) AS last_event,
       avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed
FROM readings GROUP BY 1, 2
"""

HOURLY_READINGS = f"""
SELECT country, city, date_trunc('hour', event_time) AS hour_start, count(*) AS observations,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(windspeed) AS avg_windspeed, max(windspeed) AS max_windspeed
FROM (SELECT * FROM readings WHERE {HAS_PLACE_KEY} AND event_time IS NOT NULL QUALIFY {_IS_LATEST_POLL})
GROUP BY ALL
"""

READINGS_TO_DAILY = f"""
SELECT country, city, event_time::DATE AS obs_date,
       max(temperature) FILTER (temperature BETWEEN -50 AND 60) AS temp_max,
       min(temperature) FILTER (temperature BETWEEN -50 AND 60) AS temp_min,
       max(windspeed) FILTER (windspeed BETWEEN 0 AND 60) AS wind_max,
       count(DISTINCT hour(event_time))::INT AS hours_covered
FROM readings WHERE {HAS_PLACE_KEY} AND event_time IS NOT NULL GROUP BY ALL
"""

STUCK_READINGS = f"""
WITH observations AS (
    SELECT * FROM readings
    WHERE {HAS_PLACE_KEY} AND event_time IS NOT NULL AND temperature + windspeed IS NOT NULL
    QUALIFY {_IS_LATEST_POLL}
)
SELECT country, city, min(event_time) AS stuck_from, max(event_time) AS stuck_until,
       count(*) AS observations, temperature, windspeed
FROM (
    SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY event_time) - row_number()
        OVER (PARTITION BY country, city, temperature, windspeed ORDER BY event_time) AS stretch
    FROM observations
)
GROUP BY country, city, temperature, windspeed, stretch HAVING count(*) >= 10
"""

WIND_ROSE = f"""
SELECT *, reading_count / sum(reading_count) OVER (PARTITION BY country, city) AS share
FROM (
    SELECT country, city, floor(winddirection / 22.5 + 0.5)::INT % 16 AS sector,
           'level_' || ((windspeed >= 10)::INT + (windspeed > 20)::INT) AS wind_alert_level,
           count(*) AS reading_count, avg(windspeed) AS avg_windspeed
    FROM readings WHERE {HAS_PLACE_KEY} AND windspeed >= 0 AND winddirection BETWEEN 0 AND 360
    GROUP BY ALL
)
"""

LIVE_HISTORY_RECONCILIATION = f"""
WITH {HISTORY},
live AS (
    SELECT country, city, event_time::DATE AS obs_date, count(*) AS live_rows,
           max(temperature) AS live_temp_max, max(windspeed) AS live_wind_max
    FROM readings WHERE {HAS_PLACE_KEY} GROUP BY ALL
),
archived AS (
    SELECT country, city, obs_date, count(*) AS history_rows,
           max(temp_max) AS history_temp_max, max(wind_max) AS history_wind_max
    FROM history GROUP BY ALL
)
SELECT country, city, obs_date,
       CASE WHEN history_rows IS NULL THEN 'live_only' WHEN live_rows IS NULL THEN 'history_only'
            ELSE 'both' END AS status,
       live_temp_max, history_temp_max, live_temp_max - history_temp_max AS temp_difference,
       live_wind_max, history_wind_max, live_wind_max - history_wind_max AS wind_difference
FROM live FULL JOIN archived USING (country, city, obs_date)
WHERE obs_date BETWEEN (SELECT min(arrived_at)::DATE FROM readings)
                   AND (SELECT max(arrived_at)::DATE FROM readings)
"""

READING_SPIKES = f"""
WITH observations AS (
    SELECT * FROM readings WHERE {HAS_PLACE_KEY} AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, city, event_time ORDER BY arrived_at DESC, reading_id DESC) = 1
),
measures AS (
    SELECT country, city, event_time, 'temperature' AS measure, temperature AS value, 10 AS step
    FROM observations
    UNION ALL
    SELECT country, city, event_time, 'windspeed', windspeed, 25 FROM observations
)
SELECT country, city, event_time, measure, lag(value) OVER series AS value_before,
       value AS observed_value, lead(value) OVER series AS value_after
FROM measures WHERE value IS NOT NULL
WINDOW series AS (PARTITION BY country, city, measure ORDER BY event_time)
QUALIFY epoch(event_time - lag(event_time) OVER series) <= 1800
    AND epoch(lead(event_time) OVER series - event_time) <= 1800
    AND abs(value - value_before) > step + 1e-9 AND abs(value - value_after) > step + 1e-9
    AND (value > value_before) = (value > value_after)"""
