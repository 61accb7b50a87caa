"""SQL equivalents of the `anomalies` plans."""

from skytally.plans.shared_sql import (
    HISTORY,
    PROFILE_MEANS,
    IS_VALID_PROFILE,
    anomaly_flags_sql,
)

_ANOMALY_COLUMNS = (
    "reading_id, city, country, event_time, variable, observed_value, expected_value"
)
_COUNTS_BY_KIND = """
    count(*) FILTER (variable = 'temperature') AS temperature_anomalies,
    count(*) FILTER (variable = 'wind') AS wind_anomalies,
    count(*) FILTER (variable = 'alert') AS alert_anomalies"""
_MONTHLY_READINGS = (
    "monthly_readings AS (SELECT *, month(event_time) AS month FROM readings)"
)

ANOMALY_BACKFILL = f"""
WITH {HISTORY}
SELECT {_ANOMALY_COLUMNS}, year(event_time)::INT AS year, month(event_time)::INT AS month
FROM {anomaly_flags_sql()} WHERE variable IS NOT NULL
"""

STREAM_ANOMALY_DETECTION = f"""
WITH {HISTORY} SELECT {_ANOMALY_COLUMNS} FROM {anomaly_flags_sql()} WHERE variable IS NOT NULL
"""

STREAM_ANOMALIES_PROFILE_SWAP = f"""
WITH {HISTORY},
early_history AS (SELECT * FROM history WHERE obs_date < DATE '2024-01-01')
SELECT reading_id, profile_version, variable, observed_value, expected_value
FROM (
    SELECT 1 AS profile_version, * FROM {anomaly_flags_sql(history="early_history")}
    WHERE arrived_at < '2025-01-01'
    UNION ALL SELECT 2, * FROM {anomaly_flags_sql()} WHERE arrived_at >= '2025-01-01'
)
WHERE variable IS NOT NULL
"""

ANOMALY_FLAGS = f"""
WITH {HISTORY}
SELECT reading_id, temp_anomaly, wind_anomaly, alert_anomaly,
       temp_anomaly OR wind_anomaly OR alert_anomaly AS is_anomaly,
       coalesce(variable, 'none') AS anomaly_type
FROM {anomaly_flags_sql()}
"""

ANOMALY_COUNTS = f"""
WITH {HISTORY}
SELECT country, city, event_time::DATE AS event_date, count(*) AS judged, {_COUNTS_BY_KIND},
       count(variable) / count(*) AS anomaly_rate
FROM {anomaly_flags_sql()} WHERE matched GROUP BY ALL
"""

ANOMALY_THRESHOLD_SWEEP = f"""
WITH {HISTORY},
deltas AS (SELECT unnest([3, 5, 8])::DOUBLE AS temp_delta),
spreads AS (SELECT *, unnest([1, 2, 3])::DOUBLE AS sigmas FROM deltas),
grid AS (SELECT *, unnest([0.1, 0.2, 0.3])::DOUBLE AS rare FROM spreads)
SELECT temp_delta, sigmas, rare, count(reading_id) AS judged, {_COUNTS_BY_KIND}
FROM (
    SELECT grid.*, reading_id,
           CASE WHEN abs(temperature - avg_temperature) > temp_delta + 1e-9 THEN 'temperature'
                WHEN windspeed > avg_wind_speed + sigmas * wind_std + 1e-9 THEN 'wind'
                WHEN alert_probability < rare - 1e-9 AND (windspeed IS NULL OR windspeed >= 10)
                THEN 'alert' END AS variable
    FROM grid LEFT JOIN {anomaly_flags_sql()} ON matched
)
GROUP BY ALL
"""

ANOMALY_BACKTEST = f"""
WITH {HISTORY},
baselines AS (
    SELECT country, city, month, later.year, {PROFILE_MEANS}, stddev_samp(wind_max) AS wind_std
    FROM (SELECT DISTINCT country, city, month, year FROM history) later
    JOIN history USING (country, city, month)
    WHERE history.year < later.year GROUP BY ALL HAVING {IS_VALID_PROFILE}
)
SELECT country, city, year, count(*) AS judged,
       count(*) FILTER (variable = 'temperature') AS temperature_anomalies,
       count(*) FILTER (variable = 'wind') AS wind_anomalies
FROM (
    SELECT *, CASE WHEN abs(temp_max - avg_temperature) > 5 + 1e-9 THEN 'temperature'
                   WHEN wind_max > avg_wind_speed + 2 * wind_std + 1e-9 THEN 'wind' END AS variable
    FROM history JOIN baselines USING (country, city, month, year)
)
GROUP BY ALL
"""

PROFILE_COVERAGE = f"""
WITH {HISTORY}, {_MONTHLY_READINGS},
places AS (SELECT DISTINCT country, city, true AS has_history FROM history),
months AS (SELECT country, city, month, {PROFILE_MEANS} FROM history GROUP BY ALL)
SELECT country, city,
       CASE WHEN coalesce(country, '') = '' OR coalesce(city, '') = '' THEN 'no_place'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN has_history IS NULL THEN 'no_history'
            WHEN alert_probability IS NULL THEN 'no_month'
            WHEN {IS_VALID_PROFILE} THEN 'covered' ELSE 'invalid_profile' END AS status,
       count(*) AS reading_count
FROM monthly_readings
LEFT JOIN places USING (country, city) LEFT JOIN months USING (country, city, month)
GROUP BY ALL
"""

QUARTILE_OUTLIERS = f"""
WITH {HISTORY}, {_MONTHLY_READINGS},
matched AS (
    SELECT *, highs[2] + 1.5 * (highs[2] - highs[1]) AS hot,
           lows[1] - 1.5 * (lows[2] - lows[1]) AS cold,
           winds[2] + 1.5 * (winds[2] - winds[1]) AS windy
    FROM monthly_readings JOIN (
        SELECT country, city, month, quantile_disc(temp_max, [0.25, 0.75]) AS highs,
               quantile_disc(temp_min, [0.25, 0.75]) AS lows,
               quantile_disc(wind_max, [0.25, 0.75]) AS winds
        FROM history GROUP BY ALL
    ) USING (country, city, month)
)
SELECT reading_id, 'hot' AS outlier_kind, country, city, temperature AS observed_value, hot AS fence
FROM matched WHERE temperature > hot + 1e-9
UNION ALL SELECT reading_id, 'cold', country, city, temperature, cold
FROM matched WHERE temperature < cold - 1e-9
UNION ALL SELECT reading_id, 'windy', country, city, windspeed, windy
FROM matched WHERE windspeed > windy + 1e-9
"""

READING_PERCENTILE_RANK = f"""
WITH {HISTORY}, {_MONTHLY_READINGS}
SELECT reading_id, avg((temp_max <= temperature)::INT) AS temperature_rank,
       avg((wind_max <= windspeed)::INT) AS wind_rank
FROM monthly_readings JOIN history USING (country, city, month)
GROUP BY reading_id
"""

ANOMALY_EPISODES = f"""
WITH {HISTORY},
paused AS (
    SELECT *, coalesce(epoch(event_time - lag(event_time) OVER series) > 1800, true) AS begins
    FROM {anomaly_flags_sql()} WHERE variable IS NOT NULL
    WINDOW series AS (PARTITION BY country, city, variable ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY country, city, variable ORDER BY event_time) AS n
    FROM paused
)
SELECT country, city, variable, min(event_time) AS episode_start, max(event_time) AS episode_end,
       count(*) AS reading_count, max(abs(observed_value - expected_value)) AS peak_deviation
FROM numbered GROUP BY country, city, variable, n"""
