"""SQL equivalents of the plans in `profiles`."""

from skytally.plans.history_sql import REPAIR_HISTORY
from skytally.plans.ingestion_sql import PLACE_NAME_VARIANTS
from skytally.plans.shared_sql import (
    ARCHIVE_DAYS,
    HISTORY,
    POSITIONS,
    PROFILE_MEANS,
    IS_VALID_PROFILE,
    IS_VALID_TEMPERATURE,
    IS_VALID_WIND,
    SENT_HISTORY,
    great_circle_km,
    parse_date_sql,
)


def _dispersion_sql(temp_col: str, wind_col: str) -> str:
    return f"""
        stddev_samp({temp_col}) AS temp_std, stddev_samp({wind_col}) AS wind_std,
        min({temp_col}) AS temp_min, max({temp_col}) AS temp_max,
        min({wind_col}) AS wind_min, max({wind_col}) AS wind_max,
        quantile_disc({temp_col}, 0.5) AS temp_median, quantile_disc({temp_col}, 0.25) AS temp_q25,
        quantile_disc({temp_col}, 0.75) AS temp_q75, quantile_disc({wind_col}, 0.5) AS wind_median,
        quantile_disc({wind_col}, 0.25) AS wind_q25, quantile_disc({wind_col}, 0.75) AS wind_q75"""


SEASONAL_PROFILE = f"""
WITH {HISTORY} SELECT country, city, month, {PROFILE_MEANS} FROM all_history GROUP BY ALL
"""

ENRICHED_PROFILE = f"""
WITH {HISTORY}
SELECT *, {_dispersion_sql("avg_temperature", "avg_wind_speed")}
FROM (SELECT country, city, month, {PROFILE_MEANS} FROM history GROUP BY ALL HAVING {IS_VALID_PROFILE})
GROUP BY ALL
"""

ENRICHED_PROFILE_DAILY = f"""
WITH {HISTORY}
SELECT * FROM (
    SELECT country, city, month, {PROFILE_MEANS}, {_dispersion_sql("h.temp_max", "h.wind_max")}
    FROM history h GROUP BY ALL
)
WHERE {IS_VALID_PROFILE}
"""

INCOMPLETE_CITIES = f"""
WITH {HISTORY}
SELECT country, city, nb_months,
       [m::INT FOR m IN range(1, 13) IF NOT coalesce(list_contains(months, m), false)]
           AS missing_months
FROM (
    SELECT country, city, count(DISTINCT month) AS nb_months, list(DISTINCT month) AS months
    FROM all_history GROUP BY ALL
)
WHERE nb_months < 12
"""

REJECTED_PROFILES = f"""
SELECT country, city, month, avg_temperature, avg_wind_speed,
       CASE WHEN country IS NULL OR city IS NULL OR month IS NULL THEN 'null_key'
            WHEN avg_temperature IS NULL OR avg_wind_speed IS NULL THEN 'no_values'
            WHEN NOT {IS_VALID_TEMPERATURE} THEN 'temperature'
            WHEN NOT {IS_VALID_WIND} THEN 'wind' END AS reason
FROM ({SEASONAL_PROFILE}) WHERE reason IS NOT NULL
"""

CLIPPED_PROFILE = f"""
WITH RECURSIVE {HISTORY},
clipping AS (
    SELECT country, city, month, measure, count(*) AS size, list(value) AS kept, 0 AS rounds
    FROM (UNPIVOT history ON temp_max, wind_max INTO NAME measure VALUE value) GROUP BY ALL
    UNION ALL
    SELECT country, city, month, measure, size, inliers, rounds + 1
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - mean) <= 3 * deviation + 1e-9] AS inliers
        FROM (
            SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation
            FROM clipping WHERE len(kept) > 1
        )
    )
    WHERE len(inliers) < len(kept)
)
SELECT country, city, month, measure, len(c.kept) AS kept, size - len(c.kept) AS removed, rounds,
       list_avg(c.kept) AS clipped_mean, list_stddev_samp(c.kept) AS clipped_std
FROM clipping c QUALIFY rounds = max(rounds) OVER (PARTITION BY country, city, month, measure)
"""

PROFILE_INCREMENTAL_REFRESH = f"""
WITH {HISTORY}, {SENT_HISTORY}
SELECT country, city, month(obs_date)::INT AS month, count(*) AS day_rows,
       count(message_id) AS new_rows, {PROFILE_MEANS}, stddev_samp(wind_max) AS wind_std
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM sent_days)
GROUP BY 1, 2, 3
"""

BATCH_LAYER_RUN = f"""
WITH {ARCHIVE_DAYS},
months AS (
    SELECT country, city, month({parse_date_sql("obs_date")})::INT AS month, count(*) AS day_rows,
           {PROFILE_MEANS}, stddev_samp(temp_max) AS temp_std, stddev_samp(wind_max) AS wind_std
    FROM archive_days GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY country, city) AS nb_months
FROM months WHERE month IS NOT NULL QUALIFY {IS_VALID_PROFILE}
"""

# Within `cleaned`, a CTE shadows `daily_history` so that it has normalized place names.
CLEANED_PROFILE_REBUILD = f"""
WITH respelled AS (
    SELECT coalesce(usual_country, country) AS country, coalesce(usual_city, city) AS city,
           obs_date, temp_max, temp_min, wind_max
    FROM daily_history LEFT JOIN ({PLACE_NAME_VARIANTS}) USING (country, city)
),
cleaned AS (WITH daily_history AS (FROM respelled) FROM ({REPAIR_HISTORY})),
rebuilt AS (
    SELECT country, city, month(obs_date)::INT AS month, {PROFILE_MEANS},
           stddev_samp(wind_max) AS wind_std
    FROM cleaned GROUP BY ALL HAVING {IS_VALID_PROFILE}
)
SELECT country, city, month,
       CASE WHEN o.avg_temperature IS NULL THEN 'added'
            WHEN n.avg_temperature IS NULL THEN 'removed' ELSE 'kept' END AS change,
       o.avg_temperature AS old_temperature, n.avg_temperature AS new_temperature,
       o.avg_wind_speed AS old_wind_speed, n.avg_wind_speed AS new_wind_speed,
       o.wind_std AS old_wind_std, n.wind_std AS new_wind_std
FROM ({ENRICHED_PROFILE_DAILY}) o FULL JOIN rebuilt n USING (country, city, month)
"""

_WEIGHTED_MEANS = ", ".join(
    f"sum(weight * {column}) / sum(weight) FILTER ({column} IS NOT NULL) AS {column}"
    for column in ("avg_temperature", "avg_wind_speed", "wind_std", "alert_probability")
)

ESTIMATE_MISSING_PROFILES = f"""
WITH {HISTORY}, {POSITIONS},
missing AS (
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM positions)
    ANTI JOIN history USING (country, city, month)
),
known AS (FROM ({ENRICHED_PROFILE_DAILY}) JOIN positions USING (country, city)),
donors AS (
    SELECT m.country, m.city, m.month, avg_temperature, avg_wind_speed, wind_std, alert_probability,
           {great_circle_km("m", "k")} AS km, 1 / greatest(km, 1) ^ 2 AS weight
    FROM missing m JOIN known k ON m.month = k.month
    WHERE km <= 300 + 1e-9
    QUALIFY row_number() OVER (
        PARTITION BY m.country, m.city, m.month ORDER BY round(km, 9), k.country, k.city) <= 5
)
SELECT country, city, month, count(weight)::INT AS donors, {_WEIGHTED_MEANS}
FROM missing LEFT JOIN donors USING (country, city, month) GROUP BY ALL
"""
