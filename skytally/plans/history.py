"""Plans that land, correct and validate the daily history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.places import has_place
from skytally.jobs.history import CorrectedHistory, read_place_history, land
from skytally.jobs.rollups import write_deduplicated_history
from skytally.operators import history, repairs
from skytally.operators.places import get_place_positions
from skytally.operators.regions import find_spatial_outliers
from skytally.plans.replay import replay
from skytally.schemas import DAY_MEASURES, PLACE, PLACE_DAY
from skytally.sources import layouts
from skytally.sources.scratch import new_workspace
from skytally.sources.tables import read_table
from skytally.streaming.history import start_landing
from skytally.streaming.running import await_queries


def land_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full history topic, partitioned by country and city, and return the landed rows."""
    path = new_workspace(spark, "landed-history")
    land(read_table(spark, data_dir, "history_messages"), path)
    return layouts.LANDED_HISTORY.read(spark, path)


def stream_land_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each valid history message exactly once and return the landed rows."""
    job = replay(spark, data_dir, "history_messages", "landing")
    landing_path = f"{job.output}/history"
    await_queries(
        *start_landing(job.source, landing_path, f"{job.output}/quarantine", job.run)
    )
    return layouts.LANDED_MESSAGES.read(spark, landing_path)


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per city and day, then write and return it."""
    daily_history = read_table(spark, data_dir, "daily_history")
    return write_deduplicated_history(
        daily_history, new_workspace(spark, "deduplicated-history")
    ).read()


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert history messages into the deduplicated history and return the merged table."""
    table = CorrectedHistory(spark, new_workspace(spark, "corrected-history"))
    table.store(history.deduplicate(read_table(spark, data_dir, "daily_history")))
    table.merge(read_table(spark, data_dir, "history_messages"))
    return table.read()


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness, duplicates and implausible values in each city's history."""
    return history.build_quality_report(read_table(spark, data_dir, "daily_history"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each city's history."""
    return history.find_gaps(read_table(spark, data_dir, "daily_history"))


def fill_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interpolated values for gaps of up to three days in each city's series."""
    return history.interpolate_gaps(read_table(spark, data_dir, "daily_history"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a city's maximum temperature is an outlier relative to nearby cities."""
    positions = get_place_positions(read_table(spark, data_dir, "geocode_responses"))
    return find_spatial_outliers(
        read_table(spark, data_dir, "daily_history"), positions
    )


def fahrenheit_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cities whose history appears to be recorded in Fahrenheit."""
    return repairs.detect_fahrenheit_places(
        read_table(spark, data_dir, "daily_history")
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one repaired row per city and day, and return the result."""
    repaired = repairs.repair(read_table(spark, data_dir, "daily_history"))
    return write_deduplicated_history(
        repaired, new_workspace(spark, "repaired-history")
    ).read()


def place_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the history and return the results of three sample lookups.

    The lookups cover the city with the most rows, the city with the longest name and the first
    country in sort order.
    """
    daily_history = read_table(spark, data_dir, "daily_history")
    path = new_workspace(spark, "landed-history")
    layouts.LANDED_HISTORY.write(daily_history, path)
    lookup_keys = (
        daily_history.where(has_place())
        .groupBy(*PLACE)
        .count()
        .agg(
            F.min_by(F.array(*PLACE), F.struct(-F.col("count"), *PLACE)).alias(
                "busiest_place"
            ),
            F.min_by(F.array(*PLACE), F.struct(-F.length("city"), *PLACE)).alias(
                "longest_name"
            ),
            F.min(F.array("country")).alias("first_country"),
        )
        .first()
    )
    results = []
    for name, place in lookup_keys.asDict().items():
        place_history = (
            read_place_history(spark, path, *place) if place else daily_history.limit(0)
        )
        results.append(
            place_history.select(
                F.lit(name).alias("request"), *PLACE_DAY, *DAY_MEASURES
            )
        )
    return reduce(DataFrame.union, results)
