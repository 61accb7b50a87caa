"""Detect and correct level shifts in a place's temperature history, such as station moves.

Uses pairwise comparison (after Menne and Williams, Journal of Climate, 2009). Neighbours share
their weather, so their difference series is stable until one station changes. A step in that series
is attributed to the place that shows it against most of its neighbours. Each iteration takes a
place's strongest change point, splits all its difference series there and searches the segments.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import median_of_sorted, middle_of_sorted
from skytally.operators.history import collect_highs_by_month
from skytally.operators.places import NEIGHBOUR_KEY, as_neighbour
from skytally.operators.profiles import MONTHS_PER_YEAR
from skytally.operators.regions import join_neighbour_highs
from skytally.operators.repairs import POSSIBLE_TEMPERATURE, convert_to_celsius
from skytally.operators.sequences import preceding_rows_window
from skytally.schemas import PLACE, PLACE_DAY
from skytally.sources.scratch import materialize, materialize_with_metric

_PAIR_KEY_COLUMNS = (*PLACE, *NEIGHBOUR_KEY)
# Noise floor for the monthly differences: half the resolution of a reading.
_MIN_NOISE = 0.05


@dataclass(frozen=True)
class ShiftDetectionConfig:
    """Neighbour count and thresholds for shift detection."""

    neighbours: int = 8
    min_neighbours: int = 2
    min_shared_days: int = 10
    min_months_each_side: int = 6
    min_degrees: float = 0.5
    min_standard_errors: float = 6.0


@dataclass(frozen=True)
class ShiftDetectionResult:
    """The `shifts` detected in the daily highs, and the places with enough data to be `tested`.

    From the month `shifted_from` on, a place's highs are `shift` degrees Celsius higher.
    """

    shifts: DataFrame
    tested: DataFrame


def detect_shifts(
    history: DataFrame,
    positions: DataFrame,
    config: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> ShiftDetectionResult:
    """Detect level shifts by comparing each place's valid highs with those of its neighbours."""
    monthly_highs = materialize(
        collect_highs_by_month(convert_to_celsius(history).where(_is_valid_temp_max()))
    )
    differences = materialize(
        _compute_monthly_differences(monthly_highs, positions, config)
    )
    pair_counts = differences.groupBy(*_PAIR_KEY_COLUMNS).count()
    eligible_pairs = pair_counts.where(
        F.col("count") >= 2 * config.min_months_each_side
    )
    tested_places = (
        eligible_pairs.groupBy(*PLACE)
        .count()
        .where(F.col("count") >= config.min_neighbours)
    )

    # A change point is never selected twice, so the number of months bounds the iterations.
    change_points = differences.select(*PLACE, "period").limit(0)
    active_differences = differences
    while True:
        new_points = _select_change_points(
            _with_segments(active_differences, change_points), config
        )
        new_points, num_new_points = materialize_with_metric(new_points, F.count("*"))
        if not num_new_points:
            break
        change_points = change_points.union(new_points)
        # Only places with a new change point, or paired with such a place, can yield new results.
        affected_pairs = differences.join(
            as_neighbour(new_points), list(NEIGHBOUR_KEY), "left_semi"
        )
        affected_places = (
            affected_pairs.select(*PLACE).union(new_points.select(*PLACE)).distinct()
        )
        active_differences = differences.join(affected_places, list(PLACE), "left_semi")
    shifted_differences = differences.join(change_points, list(PLACE), "left_semi")
    shifts = materialize(
        _measure_shifts(_with_segments(shifted_differences, change_points), config)
    )
    return ShiftDetectionResult(shifts, tested_places.select(*PLACE))


def adjust_for_shifts(history: DataFrame, detection: ShiftDetectionResult) -> DataFrame:
    """Adjust each observed daily high, in Celsius, to its place's current level.

    `status` is either "adjusted" or the reason the day is unchanged: "no_later_shift",
    "too_few_neighbours" to test the place, or "impossible_value" if all of the day's records are
    out of range. In the last two cases `adjustment` is null.
    """
    sorted_shifts = F.sort_array(
        F.collect_list(F.struct("shifted_from", "shift"))
    ).alias("shifts")
    tested_places = detection.tested.withColumn("tested", F.lit(True))
    shifts_by_place = tested_places.join(
        detection.shifts.groupBy(*PLACE).agg(sorted_shifts), list(PLACE), "left"
    )
    high = F.coalesce(
        F.max(F.when(_is_valid_temp_max(), F.col("temp_max"))), F.max("temp_max")
    )
    observations = convert_to_celsius(history).where(F.col("temp_max").isNotNull())
    daily_highs = observations.groupBy(*PLACE_DAY).agg(high.alias("temp_max"))

    later_shifts = F.filter(
        "shifts", lambda shift: shift["shifted_from"] > F.col("obs_date")
    )
    total_shift = F.aggregate(
        later_shifts, F.lit(0.0), lambda acc, shift: acc + shift["shift"]
    )
    adjustment = F.when(
        _is_valid_temp_max() & F.col("tested"), F.coalesce(total_shift, F.lit(0.0))
    )
    status = (
        F.when(~_is_valid_temp_max(), "impossible_value")
        .when(F.isnull("tested"), "too_few_neighbours")
        .when(F.array_size(later_shifts) > 0, "adjusted")
        .otherwise("no_later_shift")
    )
    return daily_highs.join(shifts_by_place, list(PLACE), "left").select(
        *PLACE_DAY,
        "temp_max",
        adjustment.alias("adjustment"),
        (F.col("temp_max") + F.coalesce(adjustment, F.lit(0.0))).alias(
            "adjusted_temp_max"
        ),
        status.alias("status"),
    )


def _is_valid_temp_max() -> Column:
    return F.col("temp_max").between(*POSSIBLE_TEMPERATURE)


def _compute_monthly_differences(
    monthly_highs: DataFrame, positions: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Compute each pair's median daily `difference`, minus its mean for that calendar month.

    Returns one row per pair and `period`, a month index that is continuous across years.
    """
    period = F.col("year") * MONTHS_PER_YEAR + F.col("month") - 1
    daily_differences = F.array_compact(
        F.zip_with(
            "highs", "their_highs", lambda high, neighbour_high: high - neighbour_high
        )
    )
    pair_months = (
        join_neighbour_highs(monthly_highs, positions, config.neighbours)
        .join(monthly_highs, [*PLACE, "year", "month"])
        .select(
            *_PAIR_KEY_COLUMNS,
            period.alias("period"),
            F.sort_array(daily_differences).alias("daily"),
        )
    )
    median = F.when(
        F.array_size("daily") >= config.min_shared_days, median_of_sorted("daily")
    )
    seasonal_mean = F.avg("median").over(
        Window.partitionBy(*_PAIR_KEY_COLUMNS, F.col("period") % MONTHS_PER_YEAR)
    )
    return (
        pair_months.select(*_PAIR_KEY_COLUMNS, "period", median.alias("median"))
        .select(
            *_PAIR_KEY_COLUMNS,
            "period",
            (F.col("median") - seasonal_mean).alias("difference"),
        )
        .where(F.col("difference").isNotNull())
    )


def _with_segments(differences: DataFrame, change_points: DataFrame) -> DataFrame:
    """Add each period's latest change point for the place (`own_cut`) and neighbour (`their_cut`)."""
    points_by_place = change_points.groupBy(*PLACE).agg(
        F.collect_list("period").alias("cuts")
    )

    def latest_change_point(column: str) -> Column:
        return F.array_max(F.filter(column, lambda point: point <= F.col("period")))

    points_by_neighbour = as_neighbour(points_by_place).withColumnRenamed(
        "cuts", "their_cuts"
    )
    return (
        differences.join(points_by_neighbour, list(NEIGHBOUR_KEY), "left")
        .join(points_by_place, list(PLACE), "left")
        .withColumns(
            {
                "own_cut": latest_change_point("cuts"),
                "their_cut": latest_change_point("their_cuts"),
            }
        )
        .drop("cuts", "their_cuts")
        .repartition(*PLACE)
    )


def _with_step_statistics(segments: DataFrame) -> DataFrame:
    """Score each period as a candidate change point within its segment.

    Adds `step` (the change in mean), `score` (the step in standard errors) and `room` (the number
    of months on the shorter side).
    """
    ordered_window = Window.partitionBy(
        *_PAIR_KEY_COLUMNS, "own_cut", "their_cut"
    ).orderBy("period")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    difference = F.col("difference")
    # Estimate the noise from month-over-month changes so that level shifts do not inflate it.
    change = difference - F.lag(difference).over(ordered_window)
    segments = segments.withColumn("noise", change * change / 2)
    noise_variance = F.greatest(F.avg("noise").over(full_window), F.lit(_MIN_NOISE**2))

    num_before = F.count(difference).over(preceding_rows_window(ordered_window))
    sum_before = F.sum(difference).over(preceding_rows_window(ordered_window))
    num_after = F.count(difference).over(full_window) - num_before
    step = (
        F.sum(difference).over(full_window) - sum_before
    ) / num_after - F.try_divide(sum_before, num_before)
    score = step * F.sqrt(
        num_before * num_after / (num_before + num_after) / noise_variance
    )
    return segments.withColumns(
        {"step": step, "score": score, "room": F.least(num_before, num_after)}
    )


def _select_change_points(
    segments: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Return the `period` of each place's strongest remaining significant change point, if any."""
    has_enough_months = F.col("room") >= config.min_months_each_side
    candidates = (
        _with_step_statistics(segments)
        .groupBy(*PLACE, "period")
        .agg(
            F.sort_array(
                F.collect_list(F.when(has_enough_months, F.col("step")))
            ).alias("steps"),
            F.sort_array(
                F.collect_list(F.when(has_enough_months, F.col("score")))
            ).alias("scores"),
            F.abs(F.sum(F.col("score") * F.abs("score"))).alias("fit"),
        )
    )
    # A majority of pairs must confirm a change point; its date is the best fit across all pairs.
    lower_median, upper_median = middle_of_sorted("scores")
    is_significant = (
        (F.array_size("scores") >= config.min_neighbours)
        & (F.greatest(lower_median, -upper_median) >= config.min_standard_errors)
        & (F.abs(median_of_sorted("steps")) >= config.min_degrees)
    )
    best_period = F.max_by("period", F.struct("fit", "period"))
    return (
        candidates.where(is_significant)
        .groupBy(*PLACE)
        .agg(best_period.alias("period"))
    )


def _measure_shifts(segments: DataFrame, config: ShiftDetectionConfig) -> DataFrame:
    """Estimate each shift as the median, across neighbours, of the step between adjacent segments."""
    segment_means = segments.groupBy(*_PAIR_KEY_COLUMNS, "own_cut", "their_cut").agg(
        F.avg("difference").alias("level"), F.min("period").alias("start")
    )
    ordered_window = Window.partitionBy(*_PAIR_KEY_COLUMNS, "their_cut").orderBy(
        "start"
    )
    steps = segment_means.withColumn(
        "step", F.col("level") - F.lag("level").over(ordered_window)
    )
    change_point = F.col("own_cut")
    shifted_from = F.make_date(
        F.floor(change_point / MONTHS_PER_YEAR).cast("int"),
        change_point % MONTHS_PER_YEAR + 1,
        F.lit(1),
    )
    shifts = (
        steps.where(F.col("step").isNotNull())
        .groupBy(*PLACE, shifted_from.alias("shifted_from"))
        .agg(
            F.median("step").alias("shift"),
            F.count("*").cast("int").alias("neighbours"),
        )
    )
    return shifts.where(F.abs("shift") >= config.min_degrees)
