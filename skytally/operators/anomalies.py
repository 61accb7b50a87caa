"""Anomaly detection for live readings, based on each location's seasonal profile.

Three rules apply, in order of precedence: the temperature is far from the monthly mean, the wind is
far above it, or a wind alert is raised in a month that rarely has alerts. A rule that cannot be
evaluated because of a missing value yields null, which does not count as an anomaly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions.numbers import (
    any_true,
    bitset_agg,
    count_true,
    exceeds,
    sample_stddev,
    sum_squared_deviations,
    total,
)
from skytally.functions.places import has_place
from skytally.functions.times import utc_date, utc_month, utc_year
from skytally.functions.weather import WIND_ALERT_SCALE
from skytally.operators import profiles
from skytally.operators.grading import graded_readings
from skytally.operators.history import get_usable_rows
from skytally.operators.lookups import Lookup
from skytally.operators.messages import parse_payloads, to_messages
from skytally.operators.sequences import preceding_rows_window
from skytally.schemas import PLACE, PLACE_MONTH

# Maps each anomaly kind to its flag column, in order of precedence.
FLAG_COLUMNS = {
    "temperature": "temp_anomaly",
    "wind": "wind_anomaly",
    "alert": "alert_anomaly",
}

_THRESHOLD_NAMES = ("temp_delta", "sigmas", "rare")


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for the three anomaly rules."""

    temp_delta: float = 5.0
    sigmas: float = 2.0
    rare: float = 0.2

    def temperature(self, column: str = "temperature") -> Column:
        """Flag temperatures more than `temp_delta` degrees above or below the mean."""
        return exceeds(F.abs(F.col(column) - F.col("avg_temperature")), self.temp_delta)

    def wind(self, column: str = "windspeed") -> Column:
        """Flag wind speeds more than `sigmas` standard deviations above the mean."""
        return exceeds(
            column, F.col("avg_wind_speed") + self.sigmas * F.col("wind_std")
        )

    def alert(self) -> Column:
        """Flag wind alerts raised when the alert probability is below `rare`."""
        return WIND_ALERT_SCALE.is_raised() & exceeds(self.rare, "alert_probability")


DEFAULT_RULES = AnomalyRules()


def with_month(readings: DataFrame) -> DataFrame:
    """Add the calendar `month` used to join a reading to its location's history."""
    return readings.withColumn("month", utc_month("event_time"))


def with_profile(
    source: DataFrame, profile: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join graded readings to the profile on location and month. `source` may be a stream."""
    lookup = Lookup(profile.select(*schemas.DETECTION_PROFILE.names), PLACE_MONTH)
    return lookup.join(with_month(graded_readings(source)), how, salt_by="reading_id")


def with_anomaly_flags(
    enriched: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Add a nullable flag per rule, `is_anomaly`, and the first triggered rule as `variable`."""
    flags = dict(
        zip(FLAG_COLUMNS.values(), (rules.temperature(), rules.wind(), rules.alert()))
    )
    return enriched.withColumns(flags).withColumns(
        {
            "is_anomaly": any_true(map(F.col, FLAG_COLUMNS.values())),
            "variable": F.coalesce(
                *(F.when(F.col(flag), kind) for kind, flag in FLAG_COLUMNS.items())
            ),
        }
    )


def filter_anomalies(
    enriched: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the readings that trigger a rule, and add their observed and expected values."""
    is_temperature = F.col(FLAG_COLUMNS["temperature"])
    is_wind = F.col(FLAG_COLUMNS["wind"])
    observed = F.when(is_temperature, F.col("temperature")).when(
        is_wind, F.col("windspeed")
    )
    expected = (
        F.when(is_temperature, F.col("avg_temperature"))
        .when(is_wind, F.col("avg_wind_speed"))
        .otherwise(F.col("alert_probability"))
    )
    anomalies = with_anomaly_flags(enriched, rules).where("is_anomaly")
    return anomalies.withColumns(
        {"observed_value": observed, "expected_value": expected}
    )


def detect_anomalies(
    source: DataFrame, profile: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Detect anomalies in a batch or stream of readings or graded messages."""
    anomalies = filter_anomalies(with_profile(source, profile), rules)
    arrival_cols = ["arrived_at"] if "arrived_at" in source.columns else []
    return anomalies.select(*schemas.ANOMALY.names, *arrival_cols)


def to_anomaly_messages(anomalies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize anomalies as messages for the anomaly topic, appending the `keep` columns."""
    return to_messages(anomalies, *schemas.ANOMALY_PAYLOAD.names, keep=keep)


def parse_anomalies(messages: DataFrame) -> DataFrame:
    """Parse messages from the anomaly topic into anomaly records."""
    parsed = parse_payloads(messages, schemas.ANOMALY_PAYLOAD)
    return parsed.withColumnRenamed("message_id", "reading_id").select(
        *schemas.ANOMALY.names, "arrived_at"
    )


def with_archive_partitions(anomalies: DataFrame) -> DataFrame:
    """Add the anomaly archive's `year` and `month` partition columns."""
    return with_month(anomalies.withColumn("year", utc_year("event_time")))


def flag_readings(
    readings: DataFrame, profile: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rule flags for every reading, even if it is normal or cannot be evaluated."""
    flagged = with_anomaly_flags(with_profile(readings, profile, "left"), rules)
    anomaly_type = F.coalesce("variable", F.lit("none")).alias("anomaly_type")
    return flagged.select(
        "reading_id", *FLAG_COLUMNS.values(), "is_anomaly", anomaly_type
    )


def counts_by_kind() -> list[Column]:
    """Return aggregates that count rows by `variable`, named `temperature_anomalies` and so on."""
    return [
        F.count_if(F.col("variable") == kind).alias(f"{kind}_anomalies")
        for kind in FLAG_COLUMNS
    ]


def count_daily_anomalies(
    readings: DataFrame, profile: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Count evaluated readings and anomalies by kind per location and day, with the anomaly rate."""
    daily_counts = (
        with_anomaly_flags(with_profile(readings, profile), rules)
        .groupBy(*PLACE, utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("judged"), *counts_by_kind())
    )
    anomaly_count = total(F.col(f"{kind}_anomalies") for kind in FLAG_COLUMNS)
    return daily_counts.withColumn("anomaly_rate", anomaly_count / F.col("judged"))


def sweep_thresholds(
    readings: DataFrame,
    profile: DataFrame,
    temp_deltas: Sequence[float] = (3.0, 5.0, 8.0),
    sigmas: Sequence[float] = (1.0, 2.0, 3.0),
    rarity_thresholds: Sequence[float] = (0.1, 0.2, 0.3),
) -> DataFrame:
    """Count anomalies by kind for every combination of the given thresholds, in a single pass.

    A reading that triggers a rule at one threshold also triggers it at all more sensitive ones.
    Readings are therefore pre-aggregated by how many thresholds of each rule they breach, and only
    this small aggregate is exploded across the combinations.
    """
    # Each rule's thresholds, from most to least sensitive.
    threshold_grid = (
        sorted(set(temp_deltas)),
        sorted(set(sigmas)),
        sorted(set(rarity_thresholds), reverse=True),
    )
    breach_counts = (
        count_true(
            AnomalyRules(temp_delta=threshold).temperature()
            for threshold in threshold_grid[0]
        ),
        count_true(
            AnomalyRules(sigmas=threshold).wind() for threshold in threshold_grid[1]
        ),
        count_true(
            AnomalyRules(rare=threshold).alert() for threshold in threshold_grid[2]
        ),
    )
    reading_counts = (
        with_profile(readings, profile)
        .groupBy(
            *(count.alias(kind) for count, kind in zip(breach_counts, FLAG_COLUMNS))
        )
        .agg(F.count("*").alias("readings"))
    )
    # A zero-count row keeps every combination in the report even if no readings were evaluated.
    zero_row = readings.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("readings")
    )

    def build_combination(indices: tuple[int, ...]) -> Column:
        thresholds = (
            F.lit(float(values[index])).alias(name)
            for name, values, index in zip(_THRESHOLD_NAMES, threshold_grid, indices)
        )
        kinds = (
            F.when(F.col(kind) > index, kind)
            for kind, index in zip(FLAG_COLUMNS, indices)
        )
        return F.struct(*thresholds, F.coalesce(*kinds).alias("variable"))

    combinations = map(
        build_combination, product(*(range(len(values)) for values in threshold_grid))
    )
    anomaly_counts = (
        F.sum(F.when(F.col("variable") == kind, F.col("readings")).otherwise(0)).alias(
            f"{kind}_anomalies"
        )
        for kind in FLAG_COLUMNS
    )
    return (
        reading_counts.unionByName(zero_row, allowMissingColumns=True)
        .select("readings", F.inline(F.array(*combinations)))
        .groupBy(*_THRESHOLD_NAMES)
        .agg(F.sum("readings").alias("judged"), *anomaly_counts)
    )


def backtest(history: DataFrame, rules: AnomalyRules = DEFAULT_RULES) -> DataFrame:
    """Count the history rows that a profile of prior years would flag, per location and year."""
    usable_rows = get_usable_rows(history)
    baselines = Lookup(
        profiles.filter_valid_rows(_build_prior_years_profile(usable_rows)),
        [*PLACE_MONTH, "year"],
    )
    variable = F.when(rules.temperature("temp_max"), "temperature").when(
        rules.wind("wind_max"), "wind"
    )
    flagged = baselines.join(usable_rows).withColumn("variable", variable)
    yearly_counts = flagged.groupBy(*PLACE, "year").agg(
        F.count("*").alias("judged"), *counts_by_kind()
    )
    return yearly_counts.drop("alert_anomalies")


def _build_prior_years_profile(history: DataFrame) -> DataFrame:
    """Compute means and wind standard deviation over prior years, per location, month and year."""
    yearly_stats = history.groupBy(*PLACE_MONTH, "year").agg(
        F.count("temp_max").alias("temp_count"),
        F.sum("temp_max").alias("temp_sum"),
        F.count("wind_max").alias("wind_count"),
        F.avg("wind_max").alias("wind_mean"),
        sum_squared_deviations("wind_max").alias("wind_squares"),
    )
    year_window = Window.partitionBy(*PLACE_MONTH).orderBy("year")
    # Shift by the first year's mean to keep the sums small and avoid catastrophic cancellation.
    yearly_stats = yearly_stats.withColumn(
        "origin", F.first("wind_mean", ignorenulls=True).over(year_window)
    )
    weight = F.col("wind_count")
    offset = F.col("wind_mean") - F.col("origin")

    def sum_prior_years(value: Column | str) -> Column:
        return F.sum(value).over(preceding_rows_window(year_window))

    mean_offset = F.try_divide(
        sum_prior_years(weight * offset), sum_prior_years(weight)
    )
    sum_squares = sum_prior_years(F.col("wind_squares") + weight * offset * offset)
    sum_squares -= sum_prior_years(weight) * mean_offset * mean_offset
    return yearly_stats.select(
        *PLACE_MONTH,
        "year",
        F.try_divide(sum_prior_years("temp_sum"), sum_prior_years("temp_count")).alias(
            "avg_temperature"
        ),
        (F.col("origin") + mean_offset).alias("avg_wind_speed"),
        sample_stddev(sum_squares, sum_prior_years(weight)).alias("wind_std"),
    )


def coverage(readings: DataFrame, profile: DataFrame) -> DataFrame:
    """Count readings per location by whether the unvalidated `profile` covers them, or why not."""
    month = F.col("month")
    month_bitsets = (
        profile.where(month.isNotNull())
        .groupBy(*PLACE)
        .agg(
            bitset_agg(month).alias("known_months"),
            bitset_agg(F.when(profiles.rejection_reason().isNull(), month)).alias(
                "valid_months"
            ),
        )
    )
    status = (
        F.when(~has_place(), "no_place")
        .when(month.isNull(), "no_time")
        .when(F.col("known_months").isNull(), "no_history")
        .when(F.bit_get("known_months", month) == 0, "no_month")
        .when(F.bit_get("valid_months", month) == 0, "invalid_profile")
        .otherwise("covered")
    )
    return (
        with_month(readings)
        .groupBy(*PLACE_MONTH)
        .count()
        .join(month_bitsets, list(PLACE), "left")
        .groupBy(*PLACE, status.alias("status"))
        .agg(F.sum("count").alias("reading_count"))
    )
