"""Climate statistics from the daily history: roll-ups, normals, trends and extremes."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import bitset_agg, exceeds, sample_stddev
from skytally.functions.weather import is_climate_alert
from skytally.operators.history import (
    compute_daily_highs,
    get_usable_rows,
    with_departure,
)
from skytally.operators.profiles import MONTHS_PER_YEAR
from skytally.schemas import (
    INT,
    LONG,
    NUMBER,
    PLACE,
    PLACE_KEY,
    PLACE_MONTH,
    build_schema,
)

# Day numbers are relative to the first date in the archive.
REFERENCE_DATE = date(2014, 1, 1)
YEAR_DAYS = 365.25
COMMON_YEAR_DAYS = 365
EULER_GAMMA = 0.5772156649

# A day is unusually hot if its high exceeds the monthly mean high by more than this many degrees.
HOT_EXCESS = 5.0

CURVE_WEIGHTS = ("base_temp", "cos_weight", "sin_weight")

_NORMAL_SCHEMA = build_schema(
    PLACE_KEY,
    day_of_year=INT,
    samples=LONG,
    normal_temp=NUMBER,
    squares=NUMBER,
    temp_p90=NUMBER,
)


def day_number() -> Column:
    """Return the number of days from `REFERENCE_DATE` to `obs_date`."""
    return F.datediff("obs_date", F.lit(REFERENCE_DATE))


def season_angle() -> Column:
    """Return the phase of `obs_date` in the annual cycle, in radians."""
    return 2 * math.pi * day_number() / YEAR_DAYS


def seasonal_component() -> Column:
    """Return the seasonal curve's offset from `base_temp` on `obs_date`."""
    return F.col("cos_weight") * F.cos(season_angle()) + F.col("sin_weight") * F.sin(
        season_angle()
    )


def _count_distinct_days(condition: Column) -> Column:
    """Count the distinct days on which `condition` holds, for groups within a single month."""
    return F.bit_count(bitset_agg(F.when(condition, F.dayofmonth("obs_date") - 1)))


def rollup(history: DataFrame) -> DataFrame:
    """Aggregate the history at city, country and world level, by year and across all years."""
    aggregates = {
        "day_rows": F.count("*"),
        "alert_rows": F.count_if(is_climate_alert()),
        "alert_days": _count_distinct_days(is_climate_alert()),
        "temp_sum": F.sum("temp_max"),
        "temp_count": F.count("temp_max"),
        "wind_sum": F.sum("wind_max"),
        "wind_count": F.count("wind_max"),
    }
    sums = [F.sum(name).alias(name) for name in aggregates]
    monthly_groups = get_usable_rows(history).groupBy(*PLACE_MONTH, "year")
    place_totals = (
        monthly_groups.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        .groupingSets([[*PLACE, "year"], PLACE], *PLACE, "year")
        .agg(*sums)
    )
    # Each location now has one row per period, so the row count is the distinct location count.
    scope_groups = place_totals.groupingSets(
        [[*PLACE, "year"], ["country", "year"], ["year"]], *PLACE, "year"
    )
    scope = (
        F.when(F.isnull("country"), "world")
        .when(F.isnull("city"), "country")
        .otherwise("city")
    )
    return scope_groups.agg(F.count("*").alias("places"), *sums).select(
        scope.alias("scope"),
        *PLACE,
        "year",
        "places",
        "day_rows",
        "alert_days",
        F.try_divide("temp_sum", "temp_count").alias("avg_temperature"),
        F.try_divide("wind_sum", "wind_count").alias("avg_wind_speed"),
        F.try_divide("alert_rows", "day_rows").alias("alert_probability"),
    )


def find_hot_days(history: DataFrame, excess: float = HOT_EXCESS) -> DataFrame:
    """Return days whose high is more than `excess` above the location's calendar-month mean."""
    return with_departure(compute_daily_highs(history)).where(
        exceeds("departure", excess)
    )


def find_heat_waves(
    history: DataFrame, excess: float = HOT_EXCESS, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive hot days for each location."""
    row_number = F.row_number().over(Window.partitionBy(*PLACE).orderBy("obs_date"))
    runs = (
        find_hot_days(history, excess)
        .withColumn("run", F.date_sub("obs_date", row_number))
        .groupBy(*PLACE, "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("length_days"),
            F.max("temp_max").alias("peak_temp"),
            F.avg("departure").alias("avg_excess"),
        )
    )
    return runs.where(F.col("length_days") >= min_days).drop("run")


def compute_daily_normals(history: DataFrame, radius_days: int = 7) -> DataFrame:
    """Compute statistics of the highs within `radius_days` of each day of the year, per location.

    Days are numbered as in a non-leap year, with 29 February mapped to the 28th. Spark windows
    cannot wrap around the year, so NumPy is used after aggregating to one row per location and day.
    """

    def compute_normals(
        place_key: tuple[pa.Scalar, ...], daily_highs: pa.Table
    ) -> pa.Table:
        daily_highs = daily_highs.sort_by("temp_max")
        offsets = np.arange(-radius_days, radius_days + 1)
        target_days = (
            daily_highs["own_day"].to_numpy()[:, None] - 1 + offsets
        ).ravel() % COMMON_YEAR_DAYS + 1
        # A stable sort groups the samples by day and keeps each day's highs in ascending order.
        sort_order = np.argsort(target_days.astype(np.int16), kind="stable")
        highs = daily_highs["temp_max"].to_numpy().repeat(len(offsets))[sort_order]
        days, starts, counts = np.unique(
            target_days[sort_order], return_index=True, return_counts=True
        )
        means = np.add.reduceat(highs, starts) / counts
        return pa.table(
            {
                **{
                    name: pa.repeat(value, len(days))
                    for name, value in zip(PLACE, place_key)
                },
                "day_of_year": days.astype(np.int32),
                "samples": counts,
                "normal_temp": means,
                "squares": np.add.reduceat((highs - means.repeat(counts)) ** 2, starts),
                "temp_p90": highs[starts + (9 * counts - 1) // 10],
            }
        )

    day = F.dayofmonth("obs_date")
    day = F.when((F.col("month") == 2) & (day == 29), 28).otherwise(day)
    day_of_year = F.dayofyear(F.make_date(F.lit(REFERENCE_DATE.year), "month", day))
    return (
        compute_daily_highs(history)
        .select(*PLACE, day_of_year.alias("own_day"), "temp_max")
        .groupBy(*PLACE)
        .applyInArrow(compute_normals, _NORMAL_SCHEMA)
        .withColumn("squares", sample_stddev("squares", "samples"))
        .withColumnRenamed("squares", "temp_std")
    )


def fit_warming_trend(history: DataFrame, min_days: int = 730) -> DataFrame:
    """Fit a least-squares trend per location to the daily highs' departures from monthly means.

    Departures sum to zero within a calendar month, so the regression sums can be derived from each
    month's centred sums without joining the daily rows to their means.
    """
    day, high = day_number(), F.col("temp_max")
    monthly_stats = (
        compute_daily_highs(history)
        .groupBy(*PLACE_MONTH)
        .agg(
            F.count("*").alias("days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.avg(day).alias("mean_day"),
            F.regr_sxx(high, day).alias("xx"),
            F.regr_sxy(high, day).alias("xy"),
            F.regr_syy(high, day).alias("yy"),
        )
    )
    days, mean_day = F.col("days"), F.col("mean_day")
    between_month_sxx = F.sum(days * mean_day**2) - F.sum(
        days * mean_day
    ) ** 2 / F.sum(days)
    slope = F.try_divide(F.sum("xy"), F.sum("xx") + between_month_sxx)
    trends = monthly_stats.groupBy(*PLACE).agg(
        F.sum(days).alias("day_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (slope * 10 * YEAR_DAYS).alias("trend_per_decade"),
        _root((F.sum("yy") - slope * F.sum("xy")) / F.sum(days)).alias("rmse"),
    )
    return trends.where(F.col("day_count") >= min_days)


def fit_seasonal_curves(history: DataFrame) -> DataFrame:
    """Fit a least-squares annual sinusoid to the daily highs of each location with all 12 months."""
    return fit_seasonal_curves_from_highs(compute_daily_highs(history))


def fit_seasonal_curves_from_highs(daily_highs: DataFrame) -> DataFrame:
    """Fit the same curves as `fit_seasonal_curves` from the output of `compute_daily_highs`."""
    features = daily_highs.withColumns(
        {"c": F.cos(season_angle()), "s": F.sin(season_angle()), "y": F.col("temp_max")}
    )
    pairs = ("cc", "ss", "cs", "cy", "sy", "yy")
    place_stats = features.groupBy(*PLACE).agg(
        F.count("*").alias("day_count"),
        F.bit_count(bitset_agg(F.col("month"))).alias("months"),
        *(F.avg(name).alias(name) for name in "csy"),
        *(F.covar_pop(*pair).alias(pair) for pair in pairs),
    )
    # Solve the two normal equations of the centred variables using Cramer's rule.
    cc, ss, cs, cy, sy, yy = map(F.col, pairs)
    cos_weight = F.try_divide(cy * ss - sy * cs, cc * ss - cs * cs)
    sin_weight = F.try_divide(sy * cc - cy * cs, cc * ss - cs * cs)
    return place_stats.where(F.col("months") == MONTHS_PER_YEAR).select(
        *PLACE,
        "day_count",
        (F.col("y") - cos_weight * F.col("c") - sin_weight * F.col("s")).alias(
            "base_temp"
        ),
        cos_weight.alias("cos_weight"),
        sin_weight.alias("sin_weight"),
        F.hypot(cos_weight, sin_weight).alias("amplitude"),
        _root(yy - cos_weight * cy - sin_weight * sy).alias("rmse"),
    )


def _root(mean_square: Column) -> Column:
    """Return the square root, clamping negative inputs caused by rounding error to zero."""
    return F.sqrt(F.when(mean_square < 0, 0.0).otherwise(mean_square))


def estimate_wind_return_levels(
    history: DataFrame,
    return_periods: Sequence[int] = (10, 50),
    min_days: int = 300,
    min_years: int = 3,
) -> DataFrame:
    """Estimate the wind speed for each return period, in years, by a Gumbel fit to annual maxima.

    Only years with wind measurements on at least `min_days` days are included.
    """
    annual_maxima = (
        get_usable_rows(history)
        .where(F.col("wind_max") >= 0)
        .groupBy(*PLACE_MONTH, "year")
        .agg(
            _count_distinct_days(F.lit(True)).alias("days"),
            F.max("wind_max").alias("peak"),
        )
        .groupBy(*PLACE, "year")
        .agg(F.sum("days").alias("days"), F.max("peak").alias("peak"))
        .where(F.col("days") >= min_days)
    )
    mean = F.avg("peak")
    stddev = F.stddev_samp("peak")
    return_levels = annual_maxima.groupBy(*PLACE).agg(
        F.count("*").cast("int").alias("year_count"),
        mean.alias("mean_peak"),
        stddev.alias("std_peak"),
        *(
            (mean + stddev * _gumbel_factor(n)).alias(f"level_{n}")
            for n in return_periods
        ),
    )
    return return_levels.where(F.col("year_count") >= min_years)


def _gumbel_factor(return_period: int) -> float:
    """Compute how many standard deviations the return level lies above the mean annual maximum."""
    return (
        -math.sqrt(6)
        / math.pi
        * (EULER_GAMMA + math.log(-math.log(1 - 1 / return_period)))
    )
