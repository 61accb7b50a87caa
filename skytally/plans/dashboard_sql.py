"""SQL equivalents of the `dashboard` plans."""

from skytally.plans.shared_sql import HISTORY, LEVELS, anomaly_flags_sql

_FEED_POSITION = "(row_number() OVER (ORDER BY arrived_at DESC, reading_id DESC))::INT"

STREAM_LATEST_READINGS = f"""
SELECT {_FEED_POSITION} AS feed_position, reading_id, city, country, latitude, longitude,
       temperature, windspeed, event_time, {LEVELS}
FROM readings QUALIFY feed_position <= 50
"""

STREAM_LATEST_ANOMALIES = f"""
WITH {HISTORY}
SELECT {_FEED_POSITION} AS feed_position, reading_id, city, country, event_time,
       variable, observed_value, expected_value
FROM {anomaly_flags_sql()} WHERE variable IS NOT NULL QUALIFY feed_position <= 50
"""

DASHBOARD_LISTS = f"""
WITH {HISTORY}
SELECT 'realtime' AS list_name, {_FEED_POSITION} AS feed_position, reading_id, city,
       temperature, windspeed
FROM readings QUALIFY feed_position <= 10
UNION ALL BY NAME
SELECT 'anomalies' AS list_name, {_FEED_POSITION} AS feed_position, reading_id, city,
       variable, observed_value
FROM {anomaly_flags_sql()} WHERE variable IS NOT NULL QUALIFY feed_position <= 10
"""

DASHBOARD_CHART_SERIES = """
SELECT (row_number() OVER (ORDER BY arrived_at, reading_id) - 1)::INT AS point_index,
       reading_id, temperature, windspeed
FROM (SELECT * FROM readings ORDER BY arrived_at DESC, reading_id DESC LIMIT 20)
"""
