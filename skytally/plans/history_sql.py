"""SQL equivalents of the `history` plans."""

from skytally.plans.shared_sql import (
    DAY_VALUES,
    HAS_PLACE_KEY,
    HISTORY,
    POSITIONS,
    SENT_HISTORY,
    great_circle_km,
)

_DEDUPLICATED_HISTORY = f"""{HISTORY},
best_copies AS (
    SELECT country, city, obs_date, temp_max, temp_min, wind_max,
           count(*) OVER (PARTITION BY country, city, obs_date) AS copies
    FROM history
    QUALIFY row_number() OVER (
        PARTITION BY country, city, obs_date
        ORDER BY (temp_max IS NULL)::INT + (temp_min IS NULL)::INT + (wind_max IS NULL)::INT,
                 temp_max DESC NULLS LAST, temp_min DESC NULLS LAST, wind_max DESC NULLS LAST) = 1
)"""

LAND_HISTORY = f"""
WITH {SENT_HISTORY}
SELECT nullif(city, '') AS city, nullif(country, '') AS country, date AS obs_date,
       temp_max, temp_min, wind_max
FROM sent_rows
"""

STREAM_LAND_HISTORY = f"""
WITH {SENT_HISTORY}
SELECT message_id, country, city, obs_date, temp_max, temp_min, wind_max FROM sent_days
"""

DEDUPE_HISTORY = f"WITH {_DEDUPLICATED_HISTORY} SELECT * FROM best_copies"

HISTORY_UPSERT = f"""
WITH {_DEDUPLICATED_HISTORY}, {SENT_HISTORY},
corrections AS (
    SELECT country, city, obs_date, temp_max, temp_min, wind_max
    FROM sent_days WHERE coalesce(temp_max, temp_min, wind_max) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, city, obs_date ORDER BY arrived_at DESC, message_id DESC) = 1
)
SELECT c.*,
       CASE WHEN copies IS NULL THEN 'inserted'
            WHEN c.temp_max IS DISTINCT FROM b.temp_max OR c.temp_min IS DISTINCT FROM b.temp_min
              OR c.wind_max IS DISTINCT FROM b.wind_max THEN 'updated'
            ELSE 'unchanged' END AS change
FROM corrections c LEFT JOIN best_copies b USING (country, city, obs_date)
UNION ALL
SELECT * EXCLUDE (copies), 'unchanged'
FROM best_copies ANTI JOIN corrections USING (country, city, obs_date)
"""

HISTORY_QUALITY_REPORT = f"""
WITH {HISTORY}
SELECT country, city, count(*) AS row_count, count(*) - count(obs_date) AS bad_dates,
       count(DISTINCT obs_date) AS distinct_days,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       row_count - bad_dates - distinct_days AS repeated_rows,
       count(DISTINCT obs_date) FILTER (version > 1) AS conflicting_days,
       count(*) FILTER (temp_max + temp_min + wind_max IS NULL) AS null_rows,
       count(*) FILTER (temp_max NOT BETWEEN -50 AND 60 OR temp_min NOT BETWEEN -50 AND 60
                        OR wind_max NOT BETWEEN 0 AND 60) AS implausible_rows,
       count(*) FILTER (temp_min > temp_max) AS swapped_rows
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY country, city, obs_date ORDER BY temp_max, temp_min, wind_max) AS version
    FROM all_history
)
GROUP BY country, city
"""

HISTORY_GAPS = f"""
WITH {HISTORY}
SELECT country, city, obs_date + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - obs_date - 1)::INT AS missing_days
FROM (
    SELECT *, lead(obs_date) OVER (PARTITION BY country, city ORDER BY obs_date) AS next_day
    FROM history WHERE coalesce(temp_max, temp_min, wind_max) IS NOT NULL
)
WHERE next_day > obs_date + 1
"""

FILL_HISTORY_GAPS = f"""
WITH {DAY_VALUES},
holes AS (
    SELECT *, lead(obs_date) OVER series - obs_date AS span, lead(value) OVER series AS next_value
    FROM day_values WINDOW series AS (PARTITION BY country, city, measure ORDER BY obs_date)
    QUALIFY span BETWEEN 2 AND 4
)
SELECT country, city, obs_date + step::INT AS obs_date, measure,
       (value * (span - step) + next_value * step) / span AS filled_value,
       (span - 1)::INT AS gap_days
FROM (SELECT *, unnest(range(1, span)) AS step FROM holes)
"""

NEIGHBOUR_CHECK = f"""
WITH {HISTORY}, {POSITIONS},
days AS (
    SELECT country, city, obs_date, max(temp_max) AS temp_max
    FROM history WHERE temp_max IS NOT NULL GROUP BY ALL
),
places AS (SELECT * FROM positions SEMI JOIN days USING (country, city)),
pairs AS (
    SELECT a.country, a.city, b.country AS other_country, b.city AS other_city,
           round({great_circle_km("a", "b")}, 9) AS km
    FROM places a JOIN places b ON abs(a.latitude - b.latitude) < 3
    WHERE km > 1 AND km <= 300
    QUALIFY row_number() OVER (PARTITION BY a.country, a.city ORDER BY km, b.country, b.city) <= 5
)
SELECT own.*, median(other.temp_max) AS neighbour_median, count(*)::INT AS neighbours
FROM days own JOIN pairs USING (country, city)
JOIN days other ON other.country = other_country AND other.city = other_city
               AND other.obs_date = own.obs_date
GROUP BY ALL HAVING neighbours >= 2 AND abs(own.temp_max - neighbour_median) > 5 + 1e-9
"""

_FAHRENHEIT = f"""{HISTORY},
fahrenheit AS (
    SELECT country, city, avg(too_hot::INT) AS share,
           min(obs_date) FILTER (too_hot) AS first_date, max(obs_date) FILTER (too_hot) AS last_date
    FROM (SELECT *, temp_max > 60 AND temp_max <= 140 AS too_hot FROM history)
    GROUP BY ALL HAVING share >= 0.1 AND last_date - first_date + 1 >= 7
)"""

FAHRENHEIT_PLACES = f"WITH {_FAHRENHEIT} SELECT * FROM fahrenheit"


def _fence_sql(column: str, medians: int = 0, min_days: int = 3) -> str:
    q1, median, q3 = (
        f"quantile_disc({column}, {quantile})" for quantile in (0.25, 0.5, 0.75)
    )
    spread = f"least({median} - {q1}, {q3} - {median})"
    observed_date = f"if({column} IS NULL, NULL, obs_date)"
    day_count = (
        f"least(count({column}), max({observed_date}) - min({observed_date}) + 1)"
    )
    max_deviation = f"if({day_count} >= {min_days}, greatest(8 * {spread}, {medians} * {median}, 20), NULL)"
    return f"{median} AS {column}_median, {max_deviation} AS {column}_reach"


def _nullify_spike_sql(column: str) -> str:
    return f"if(abs({column} - {column}_median) > {column}_reach + 1e-9, NULL, {column}) AS {column}"


REPAIR_HISTORY = f"""
WITH {_FAHRENHEIT},
celsius AS (
    SELECT country, city, obs_date, month, wind_max AS wind,
           if(share IS NULL, temp_max, (temp_max - 32) * 5 / 9) AS high,
           if(share IS NULL, temp_min, (temp_min - 32) * 5 / 9) AS low
    FROM history LEFT JOIN fahrenheit USING (country, city)
),
possible AS (
    SELECT * REPLACE (
        if(high BETWEEN -90 AND 60, high, NULL) AS high,
        if(low BETWEEN -90 AND 60, low, NULL) AS low,
        if(wind BETWEEN 0 AND 410, wind, NULL) AS wind
    )
    FROM celsius
),
fences AS (
    SELECT country, city, month,
           {_fence_sql("high")}, {_fence_sql("low")}, {_fence_sql("wind", medians=3, min_days=0)}
    FROM (SELECT DISTINCT * FROM possible) GROUP BY ALL
),
sound AS (
    SELECT country, city, obs_date, {_nullify_spike_sql("high")}, {_nullify_spike_sql("low")}, {_nullify_spike_sql("wind")}
    FROM possible JOIN fences USING (country, city, month)
),
repaired AS (
    SELECT country, city, obs_date, if(low > high, low, high) AS temp_max,
           if(low > high, high, low) AS temp_min, wind AS wind_max
    FROM sound WHERE coalesce(high, low, wind) IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY country, city, obs_date) AS copies
FROM repaired
QUALIFY row_number() OVER (
    PARTITION BY country, city, obs_date
    ORDER BY list_count([temp_max, temp_min, wind_max]) DESC,
             temp_max DESC NULLS LAST, temp_min DESC NULLS LAST, wind_max DESC NULLS LAST) = 1"""

PLACE_HISTORY_LOOKUP = f"""
WITH places AS (
    SELECT country, city, count(*) AS days FROM daily_history WHERE {HAS_PLACE_KEY} GROUP BY ALL
),
requests(request, country, wanted) AS (
    (SELECT 'busiest_place', country, city FROM places ORDER BY days DESC, 2, 3 LIMIT 1)
    UNION ALL
    (SELECT 'longest_name', country, city FROM places ORDER BY -length(city), 2, 3 LIMIT 1)
    UNION ALL
    SELECT 'first_country', min(country), NULL FROM places
)
SELECT request, country, nullif(city, '') AS city, obs_date, temp_max, temp_min, wind_max
FROM daily_history JOIN requests USING (country) WHERE wanted IS NULL OR city = wanted
"""
