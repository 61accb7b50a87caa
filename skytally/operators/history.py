"""Cleaning, deduplication and data quality checks for the daily history.

`obs_date` may be either an unvalidated string, as landed, or a date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import with_pushdown_barrier
from skytally.functions.numbers import any_true, bitset_to_array, bitset_agg, count_true
from skytally.functions.places import blank_names_as_null, has_place
from skytally.functions.times import parse_iso_date
from skytally.functions.weather import PLAUSIBLE_TEMPERATURE_RANGE, PLAUSIBLE_WIND_RANGE
from skytally.operators.sequences import preceding_rows_window
from skytally.schemas import DATE, DAY_MEASURES, PLACE, PLACE_DAY, PLACE_MONTH

# The hash comes first so that most sort comparisons avoid comparing the name strings.
MONTH_KEY = ("month_hash", *PLACE, "calendar_month")

_DAYS_OF_MONTH = range(1, 32)


def _with_year_and_month(history: DataFrame) -> DataFrame:
    if history.schema["obs_date"].dataType != DATE:
        history = history.withColumn(
            "obs_date", with_pushdown_barrier(parse_iso_date("obs_date"))
        )
    return history.withColumns(
        {"year": F.year("obs_date"), "month": F.month("obs_date")}
    )


def normalize_history(history: DataFrame) -> DataFrame:
    """Add `year` and `month`, and set empty names and invalid dates to null, keeping all rows."""
    return _with_year_and_month(history).withColumns(blank_names_as_null())


def get_usable_rows(history: DataFrame) -> DataFrame:
    """Return the rows that have a place and a valid date, with `year` and `month` added."""
    return _with_year_and_month(history).where(
        has_place() & F.col("obs_date").isNotNull()
    )


def with_month_key(usable_rows: DataFrame) -> DataFrame:
    """Add the `MONTH_KEY` columns, which identify a place and calendar month."""
    return usable_rows.withColumns(
        {"month_hash": F.hash(*PLACE_MONTH), "calendar_month": F.col("month")}
    )


def extreme_aggregates() -> list[Column]:
    """Return the min or max aggregate for each daily measure, aliased to the measure's name."""
    return [
        F.max("temp_max").alias("temp_max"),
        F.min("temp_min").alias("temp_min"),
        F.max("wind_max").alias("wind_max"),
    ]


def compute_daily_extremes(history: DataFrame) -> DataFrame:
    """Aggregate to one row per place and day, taking each measure's extreme across duplicates."""
    return get_usable_rows(history).groupBy(*PLACE_DAY).agg(*extreme_aggregates())


def filter_plausible_highs(history: DataFrame) -> DataFrame:
    """Return the usable rows whose `temp_max` is within the plausible range."""
    return get_usable_rows(history).where(
        F.col("temp_max").between(*PLAUSIBLE_TEMPERATURE_RANGE)
    )


def compute_daily_highs(history: DataFrame) -> DataFrame:
    """Return the highest plausible `temp_max` for each place and day that has one."""
    days = (
        filter_plausible_highs(history)
        .groupBy(*PLACE_DAY)
        .agg(F.max("temp_max").alias("temp_max"))
    )
    return days.withColumn("month", F.month("obs_date"))


def collect_highs_by_month(usable_rows: DataFrame) -> DataFrame:
    """Collect each day's highest `temp_max` into a `highs` array per place, year and month.

    The array has 31 entries, with null for missing days. Months with no `temp_max` are omitted.
    This layout lets places be compared day by day with about 30x fewer rows to shuffle and join.
    """
    highs = (F.expr(f"max(if(day = {day}, temp_max, null))") for day in _DAYS_OF_MONTH)
    return (
        usable_rows.where(F.col("temp_max").isNotNull())
        .withColumn("day", F.dayofmonth("obs_date"))
        .groupBy(*PLACE, "year", "month")
        .agg(F.array(*highs).alias("highs"))
    )


def with_departure(highs: DataFrame) -> DataFrame:
    """Add `departure`, the daily high minus the place's mean high for that calendar month."""
    monthly_mean = F.avg("temp_max").over(Window.partitionBy(*PLACE_MONTH))
    return highs.withColumn("departure", F.col("temp_max") - monthly_mean)


def deduplicate(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per place and day, with the original row count in `copies`.

    The history has no load timestamp, so the most complete row is kept, with ties broken by the
    highest measure values. The result does not depend on row order.

    Input that a repair has already partitioned and sorted by `MONTH_KEY` is not shuffled again.
    """
    completeness = count_true(F.col(name).isNotNull() for name in DAY_MEASURES)
    group_keys = MONTH_KEY if set(MONTH_KEY) <= set(history.columns) else PLACE
    days = (
        get_usable_rows(history)
        .groupBy(*group_keys, "obs_date")
        .agg(
            F.max(F.struct(completeness, *DAY_MEASURES)).alias("best"),
            F.count("*").alias("copies"),
        )
    )
    return days.select(*PLACE_DAY, *(f"best.{name}" for name in DAY_MEASURES), "copies")


def has_any_measure() -> Column:
    """Return a predicate for history rows with at least one non-null measure."""
    return F.coalesce(*DAY_MEASURES).isNotNull()


def build_quality_report(history: DataFrame) -> DataFrame:
    """Compute completeness, duplication and plausibility metrics per country and city."""
    bounds = dict(
        zip(
            DAY_MEASURES,
            (
                PLAUSIBLE_TEMPERATURE_RANGE,
                PLAUSIBLE_TEMPERATURE_RANGE,
                PLAUSIBLE_WIND_RANGE,
            ),
        )
    )
    quality_checks = {
        "null_rows": any_true(F.col(name).isNull() for name in DAY_MEASURES),
        "implausible_rows": any_true(
            ~F.col(name).between(*bounds[name]) for name in DAY_MEASURES
        ),
        "swapped_rows": F.col("temp_min") > F.col("temp_max"),
    }
    row_count = F.count("*")
    has_conflict = any_true(
        (F.min(name) != F.max(name)) | F.count(name).between(1, row_count - 1)
        for name in DAY_MEASURES
    )
    days = (
        normalize_history(history)
        .groupBy(*PLACE_DAY)
        .agg(
            row_count.alias("copies"),
            has_conflict.alias("conflicts"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    has_date = F.col("obs_date").isNotNull()
    return days.groupBy(*PLACE).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(has_date, 0).otherwise(F.col("copies"))).alias("bad_dates"),
        F.count("obs_date").alias("distinct_days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.sum(F.when(has_date, F.col("copies") - 1).otherwise(0)).alias(
            "repeated_rows"
        ),
        F.count_if(has_date & F.col("conflicts")).alias("conflicting_days"),
        *(F.sum(name).alias(name) for name in quality_checks),
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Find date ranges with no measurements between each place's first and last observed day.

    Each month's days are shuffled as a single bitset, and only runs of consecutive days are sorted.
    """
    months = (
        get_usable_rows(history)
        .where(has_any_measure())
        .groupBy(*PLACE, "year", "month")
        .agg(bitset_agg(F.dayofmonth("obs_date") - 1).alias("days"))
    )
    day_bitset = F.col("days")

    def get_dates_not_in(mask: Column) -> Column:
        bits = bitset_to_array(day_bitset.bitwiseAND(F.bitwise_not(mask)))
        return F.transform(bits, lambda bit: F.make_date("year", "month", bit + 1))

    run_bounds = F.arrays_zip(
        get_dates_not_in(F.shiftleft(day_bitset, 1)).alias("run_start"),
        get_dates_not_in(F.shiftright(day_bitset, 1)).alias("run_end"),
    )
    previous_end = F.lag("run_end").over(
        Window.partitionBy(*PLACE).orderBy("run_start")
    )
    gaps = months.select(*PLACE, F.inline(run_bounds)).select(
        *PLACE,
        F.date_add(previous_end, 1).alias("gap_start"),
        F.date_sub("run_start", 1).alias("gap_end"),
        (F.datediff("run_start", previous_end) - 1).alias("missing_days"),
    )
    return gaps.where(F.col("missing_days") > 0)


def interpolate_gaps(history: DataFrame, max_days: int = 3) -> DataFrame:
    """Return linearly interpolated values for each measure's gaps of at most `max_days` days."""
    preceding_window = preceding_rows_window(
        Window.partitionBy(*PLACE).orderBy("obs_date")
    )

    def get_preceding_gap(measure: str) -> Column:
        measured_date = F.when(F.col(measure).isNotNull(), F.col("obs_date"))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.last(measure, ignorenulls=True)
            .over(preceding_window)
            .alias("value_before"),
            F.col(measure).alias("value_after"),
            (
                F.datediff(measured_date, F.max(measured_date).over(preceding_window))
                - 1
            ).alias("gap_days"),
        )

    gap_days, step = F.col("gap_days"), F.col("step")
    gaps = (
        compute_daily_extremes(history)
        .select(
            *PLACE_DAY, F.array(*map(get_preceding_gap, DAY_MEASURES)).alias("holes")
        )
        .select(*PLACE_DAY, F.inline("holes"))
        .where(gap_days.between(1, max_days))
    )
    delta = F.col("value_after") - F.col("value_before")
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), gap_days))).select(
        *PLACE,
        F.date_sub("obs_date", gap_days + 1 - step).alias("obs_date"),
        "measure",
        (F.col("value_before") + delta * step / (gap_days + 1)).alias("filled_value"),
        "gap_days",
    )
