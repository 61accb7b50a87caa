"""SQL equivalents of the `climate` plans."""

from skytally.plans.shared_sql import (
    DAY_VALUES,
    HIGHS,
    HISTORY,
    IS_ALERT,
    POSITIONS,
    PROFILE_MEANS,
)

_RECORD_DAYS = f"""{DAY_VALUES},
record_days AS (
    SELECT *, CASE measure WHEN 'temp_min' THEN -value ELSE value END AS extremeness,
           CASE measure WHEN 'temp_max' THEN 'hottest' WHEN 'temp_min' THEN 'coldest'
                ELSE 'windiest' END AS record_kind
    FROM day_values
)"""


def _record_row_sql(measure: str, direction: str) -> str:
    return f"""(
        SELECT {{date: obs_date, value: {measure}, city: nullif(city, ''),
                 country: nullif(country, '')}}
        FROM daily_history WHERE {measure} IS NOT NULL
        ORDER BY {measure} {direction}, obs_date, nullif(country, ''), nullif(city, '') LIMIT 1
    )"""


def _place_record_sql(prefix: str, measure: str, direction: str) -> str:
    order_and_filter = (
        f"ORDER BY {measure} {direction}, obs_date) FILTER ({measure} IS NOT NULL)"
    )
    return f"first(obs_date {order_and_filter} AS {prefix}_date, first({measure} {order_and_filter} AS {prefix}_value"


def _return_level_sql(years: int) -> str:
    return f"mean_peak - std_peak * sqrt(6) / pi() * (0.5772156649 + ln(-ln(1 - 1 / {years})))"


CLIMATE_RECORDS = f"""
SELECT hot.city, hot.country, hot.date AS hottest_date, hot.value AS hottest_value,
       cold.date AS coldest_date, cold.value AS coldest_value,
       cold.city AS coldest_city, cold.country AS coldest_country,
       windy.date AS windiest_date, windy.value AS windiest_value,
       windy.city AS windiest_city, windy.country AS windiest_country
FROM (
    SELECT {_record_row_sql("temp_max", "DESC")} AS hot, {_record_row_sql("temp_min", "ASC")} AS cold,
           {_record_row_sql("wind_max", "DESC")} AS windy
)
"""

CITY_RECORDS = f"""
WITH {HISTORY}
SELECT country, city, {_place_record_sql("hottest", "temp_max", "DESC")},
       {_place_record_sql("coldest", "temp_min", "ASC")},
       {_place_record_sql("windiest", "wind_max", "DESC")}
FROM history GROUP BY country, city
"""

RECORD_PROGRESSION = f"""
WITH {_RECORD_DAYS},
records AS (
    SELECT * FROM record_days
    QUALIFY coalesce(extremeness > max(extremeness) OVER (
        PARTITION BY country, city, record_kind ORDER BY obs_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT country, city, record_kind, obs_date, value AS record_value,
       lag(value) OVER series AS previous_value,
       (obs_date - lag(obs_date) OVER series)::INT AS days_stood
FROM records WINDOW series AS (PARTITION BY country, city, record_kind ORDER BY obs_date)
"""

TOP_EXTREME_DAYS = f"""
WITH {_RECORD_DAYS}
SELECT country, record_kind,
       (row_number() OVER (PARTITION BY country, record_kind
                           ORDER BY extremeness DESC, obs_date, city))::INT AS list_position,
       city, obs_date, value AS record_value
FROM record_days QUALIFY list_position <= 10
"""

YEARLY_PROFILE_DEPARTURES = f"""
WITH {HISTORY},
yearly AS (
    SELECT country, city, year, month, count(*) AS day_rows, {PROFILE_MEANS}
    FROM history GROUP BY ALL
),
overall AS (SELECT country, city, month, {PROFILE_MEANS} FROM history GROUP BY ALL)
SELECT y.*, y.avg_temperature - o.avg_temperature AS temp_departure,
       y.avg_wind_speed - o.avg_wind_speed AS wind_departure,
       y.avg_temperature - earlier.avg_temperature AS temp_change
FROM yearly y JOIN overall o USING (country, city, month)
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) earlier
    USING (country, city, year, month)
"""

CLIMATE_ROLLUP = f"""
WITH {HISTORY}
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END
           AS scope,
       country, city, year, count(DISTINCT (country, city)) AS places, count(*) AS day_rows,
       count(DISTINCT (country, city, obs_date)) FILTER ({IS_ALERT}) AS alert_days, {PROFILE_MEANS}
FROM history GROUP BY ROLLUP (country, city), ROLLUP (year) HAVING day_rows > 0
"""

HEAT_WAVES = f"""
WITH {HIGHS}
SELECT country, city, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*)::INT AS length_days, max(high) AS peak_temp, avg(excess) AS avg_excess
FROM (
    SELECT *,
           obs_date - (row_number() OVER (PARTITION BY country, city ORDER BY obs_date))::INT
               AS run
    FROM highs WHERE excess > 5 + 1e-9
)
GROUP BY country, city, run HAVING count(*) >= 3
"""

REGIONAL_HEAT_EVENTS = f"""
WITH RECURSIVE {HIGHS}, {POSITIONS},
hot AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY obs_date, country, city) AS id,
           country, city, obs_date, high,
           floor(latitude) AS north, floor(longitude) AS east
    FROM highs JOIN positions USING (country, city) WHERE excess > 5 + 1e-9
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM (SELECT *, obs_date + unnest([-1, 0, 1]) AS near FROM hot) a
    JOIN hot b ON b.obs_date = a.near
    WHERE abs(a.north - b.north) <= 1 AND abs(a.east - b.east) % 360 IN (0, 1, 359)
),
reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING min(other) = id
    UNION SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT arg_min(obs_date, id) AS start_date, arg_min(country, id) AS country,
       arg_min(city, id) AS city, max(obs_date) AS end_date, count(*) AS place_days,
       count(DISTINCT (country, city)) AS places, max(high) AS peak_temp
FROM hot JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY event
"""

DAILY_NORMALS = f"""
WITH {HIGHS},
numbered AS (
    SELECT *,
           dayofyear(replace(strftime(obs_date, '2001-%m-%d'), '02-29', '02-28')::DATE) AS number,
           unnest(range(-7, 8)) AS distance
    FROM highs
)
SELECT country, city, ((number + distance + 364) % 365 + 1)::INT AS day_of_year,
       count(*) AS samples, avg(high) AS normal_temp, stddev_samp(high) AS temp_std,
       list_sort(list(high))[(9 * count(*) + 9) // 10] AS temp_p90
FROM numbered GROUP BY ALL
"""

WARMING_TREND = f"""
WITH {HIGHS},
days AS (SELECT *, (obs_date - DATE '2014-01-01') / 3652.5 AS decades FROM highs),
lines AS (
    SELECT country, city, regr_slope(excess, decades) AS slope,
           regr_intercept(excess, decades) AS intercept
    FROM days GROUP BY ALL HAVING count(*) >= 730
)
SELECT country, city, count(*) AS day_count, min(obs_date) AS first_date,
       max(obs_date) AS last_date, slope AS trend_per_decade,
       sqrt(avg((excess - intercept - slope * decades) ^ 2)) AS rmse
FROM days JOIN lines USING (country, city) GROUP BY ALL
"""

# Get the sine coefficient by regressing on the sine term residualized against the cosine term.
SEASONAL_CURVE_FIT = f"""
WITH {HIGHS},
days AS (
    SELECT *, cos(angle) AS c, sin(angle) AS s
    FROM (SELECT *, 2 * pi() * (obs_date - DATE '2014-01-01') / 365.25 AS angle FROM highs)
    QUALIFY count(DISTINCT month) OVER (PARTITION BY country, city) = 12
),
purged AS (SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY country, city) AS pure FROM days),
without_sine AS (
    SELECT *, regr_slope(high, pure) OVER (PARTITION BY country, city) AS sin_weight,
           high - sin_weight * s AS rest
    FROM purged
),
fitted AS (
    SELECT *, regr_intercept(rest, c) OVER place AS base_temp,
           regr_slope(rest, c) OVER place AS cos_weight
    FROM without_sine WINDOW place AS (PARTITION BY country, city)
)
SELECT country, city, count(*) AS day_count, base_temp, cos_weight, sin_weight,
       sqrt(cos_weight ^ 2 + sin_weight ^ 2) AS amplitude,
       sqrt(avg((rest - base_temp - cos_weight * c) ^ 2)) AS rmse
FROM fitted GROUP BY ALL
"""

WIND_RETURN_LEVELS = f"""
WITH {HISTORY}
SELECT country, city, count(*)::INT AS year_count, avg(peak) AS mean_peak,
       stddev_samp(peak) AS std_peak, {_return_level_sql(10)} AS level_10,
       {_return_level_sql(50)} AS level_50
FROM (
    SELECT country, city, year, max(wind_max) AS peak
    FROM history WHERE wind_max >= 0 GROUP BY ALL HAVING count(DISTINCT obs_date) >= 300
)
GROUP BY country, city HAVING count(*) >= 3
"""
