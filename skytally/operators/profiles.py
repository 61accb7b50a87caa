"""Seasonal profiles: climate averages per place and calendar month.

`avg_temperature` and `avg_wind_speed` are means of the daily maxima. Duplicate history rows are all
counted; run `history.deduplicate` first to weight each day equally.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions.numbers import bitset_agg, within
from skytally.functions.places import has_place
from skytally.functions.weather import (
    PLAUSIBLE_TEMPERATURE_RANGE,
    PLAUSIBLE_WIND_RANGE,
    is_climate_alert,
)
from skytally.operators import distributions
from skytally.operators.history import normalize_history, get_usable_rows
from skytally.operators.partitioning import choose_num_partitions
from skytally.schemas import PLACE, PLACE_MONTH

MONTHS_PER_YEAR = 12


def profile_means(is_alert: Column | None = None) -> list[Column]:
    """Return aggregates over history rows for mean temperature, mean wind and alert probability."""
    is_alert = is_climate_alert() if is_alert is None else is_alert
    return [
        F.avg("temp_max").alias("avg_temperature"),
        F.avg("wind_max").alias("avg_wind_speed"),
        F.avg(is_alert.cast("double")).alias("alert_probability"),
    ]


def build_seasonal_profile(
    history: DataFrame, is_alert: Column | None = None
) -> DataFrame:
    """Build the profile per country, city and calendar month, with the row count as `day_rows`.

    No rows are dropped: those with a missing name or an invalid date are grouped under null.
    `is_alert` overrides the condition for `alert_probability`, e.g. `is_climate_alert(temperature=30)`.
    """
    grouped = normalize_history(history).groupBy(*PLACE_MONTH)
    return grouped.agg(*profile_means(is_alert), F.count("*").alias("day_rows"))


def build_profile_with_wind_std(history: DataFrame) -> DataFrame:
    """Compute the profile means and daily wind standard deviation per country, city and month."""
    grouped = normalize_history(history).groupBy(*PLACE_MONTH)
    return grouped.agg(*profile_means(), F.stddev_samp("wind_max").alias("wind_std"))


def build_detection_profile(history: DataFrame) -> DataFrame:
    """Build the profile used for anomaly detection: valid rows only, including `wind_std`."""
    return filter_valid_rows(build_profile_with_wind_std(history))


def rejection_reason(
    temperature_range: tuple[float, float] = PLAUSIBLE_TEMPERATURE_RANGE,
    wind_range: tuple[float, float] = PLAUSIBLE_WIND_RANGE,
) -> Column:
    """Return the reason a profile row fails the null or range checks, or null if it is valid."""
    return (
        F.when(~has_place() | F.col("month").isNull(), "null_key")
        .when(
            F.col("avg_temperature").isNull() | F.col("avg_wind_speed").isNull(),
            "no_values",
        )
        .when(~within("avg_temperature", temperature_range), "temperature")
        .when(~within("avg_wind_speed", wind_range), "wind")
    )


def filter_valid_rows(
    profile: DataFrame,
    temperature_range: tuple[float, float] = PLAUSIBLE_TEMPERATURE_RANGE,
    wind_range: tuple[float, float] = PLAUSIBLE_WIND_RANGE,
) -> DataFrame:
    """Return the profile rows with a complete key and means within the given ranges."""
    return profile.where(rejection_reason(temperature_range, wind_range).isNull())


def filter_rejected_rows(profile: DataFrame) -> DataFrame:
    """Return the profile rows that `filter_valid_rows` drops, with the rejection `reason`."""
    with_reason = profile.select(
        *PLACE_MONTH,
        "avg_temperature",
        "avg_wind_speed",
        rejection_reason().alias("reason"),
    )
    return with_reason.where(F.col("reason").isNotNull())


def find_incomplete_places(profile: DataFrame) -> DataFrame:
    """Return the places with an incomplete profile, along with their missing months."""
    places = profile.groupBy(*PLACE).agg(bitset_agg(F.col("month")).alias("months"))
    all_months = F.sequence(F.lit(1), F.lit(MONTHS_PER_YEAR))
    return places.select(
        *PLACE,
        F.bit_count("months").cast("bigint").alias("nb_months"),
        F.filter(all_months, lambda month: F.bit_get("months", month) == 0).alias(
            "missing_months"
        ),
    ).where(F.col("nb_months") < MONTHS_PER_YEAR)


def with_month_count(profile: DataFrame) -> DataFrame:
    """Add `nb_months`, the number of months that the row's place has in the profile."""
    return profile.withColumn(
        "nb_months", F.count("month").over(Window.partitionBy(*PLACE))
    )


def filter_complete_places(profile: DataFrame) -> DataFrame:
    """Filter the profile to places that have all twelve months."""
    return (
        with_month_count(profile)
        .where(F.col("nb_months") == MONTHS_PER_YEAR)
        .drop("nb_months")
    )


def enrich_with_profile_stats(profile: DataFrame) -> DataFrame:
    """Enrich valid profile rows with dispersion statistics of the profile means per key.

    This is useful for a profile with several rows per key, such as one per year. With one row
    per key the standard deviations are null and all other statistics equal the mean.
    """
    key_window = Window.partitionBy(*PLACE_MONTH)
    statistics = {}
    for prefix, mean_col in {
        "temp": "avg_temperature",
        "wind": "avg_wind_speed",
    }.items():
        aggregates = {
            "std": F.stddev_samp(mean_col),
            "min": F.min(mean_col),
            "max": F.max(mean_col),
        }
        for name, probability in distributions.QUARTILES.items():
            aggregates[name] = F.percentile_approx(mean_col, probability)
        statistics |= {
            f"{prefix}_{name}": agg.over(key_window) for name, agg in aggregates.items()
        }
    return (
        filter_valid_rows(profile)
        .withColumns(statistics)
        .select(*schemas.ENRICHED_PROFILE.names)
    )


def enrich_with_daily_stats(
    profile: DataFrame, history: DataFrame, distinct_days: int | None = None
) -> DataFrame:
    """Enrich valid profile rows with the stddev, min, max and exact quartiles of the daily maxima.

    If `history` is deduplicated, pass its row count as `distinct_days`. Each place and month then
    has at most 31 rows per year, so the values need no pre-aggregation before the shuffle.
    """
    measures = {"temp": "temp_max", "wind": "wind_max"}
    num_partitions = None
    if distinct_days is not None:
        # A task holds each value three times: in the partial count, the final count and the sort.
        num_partitions = (
            3 * len(measures) * choose_num_partitions(history, distinct_days)
        )
    dispersion = distributions.describe(
        get_usable_rows(history), PLACE_MONTH, measures, num_partitions
    )
    return filter_valid_rows(profile).join(dispersion, list(PLACE_MONTH))


def compute_yearly_departures(history: DataFrame) -> DataFrame:
    """Compute the profile per year and compare it with the all-years mean and the previous year."""
    monthly_stats = (
        get_usable_rows(history)
        .groupBy(*PLACE, "year", "month")
        .agg(
            F.count("*").alias("day_rows"),
            *profile_means(),
            F.count("temp_max").alias("temp_count"),
            F.count("wind_max").alias("wind_count"),
        )
    )
    year_window = Window.partitionBy(*PLACE_MONTH).orderBy("year")
    all_years_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_departure(mean_col: str, count_col: str) -> Column:
        weighted_sum = F.sum(F.col(mean_col) * F.col(count_col)).over(all_years_window)
        return F.col(mean_col) - F.try_divide(
            weighted_sum, F.sum(count_col).over(all_years_window)
        )

    prev_year_temp = F.max("avg_temperature").over(year_window.rangeBetween(-1, -1))
    return monthly_stats.withColumns(
        {
            "temp_departure": compute_departure("avg_temperature", "temp_count"),
            "wind_departure": compute_departure("avg_wind_speed", "wind_count"),
            "temp_change": F.col("avg_temperature") - prev_year_temp,
        }
    ).drop("temp_count", "wind_count")


def diff_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two profiles and label each row as "added", "removed" or "kept"."""
    metrics = F.struct(
        F.col("avg_temperature").alias("temperature"),
        F.col("avg_wind_speed").alias("wind_speed"),
        "wind_std",
    )
    old = old.select(*PLACE_MONTH, metrics.alias("old"))
    new = new.select(*PLACE_MONTH, metrics.alias("new"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("kept")
    )
    metric_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("temperature", "wind_speed", "wind_std")
        for side in ("old", "new")
    )
    joined = old.join(new, list(PLACE_MONTH), "full")
    return joined.select(*PLACE_MONTH, change_type.alias("change"), *metric_columns)
