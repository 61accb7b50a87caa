"""Spark session setup and configuration for the jobs."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For writes partitioned by place.
PARTITIONED_WRITE_SETTINGS = {
    # File creation dominates the run time, so even a tiny partition is worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Skewed partitions are split at this size. The data grows about 9x when written as JSON.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# For steps whose result is stored or collected: delete shuffle files as soon as the step finishes
# instead of waiting for the driver's next garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Runtime defaults, applied unless spark-submit or the caller has set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A weather record compresses to a few bytes, so even one megabyte has many rows to process.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "skytally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parse_byte_size(size: str) -> int:
    """Convert a size string such as "64m" to a number of bytes."""
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?b?)", size.strip().lower()).groups()
    prefix = unit.removesuffix("b")
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(prefix)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that run partition discovery with two tasks per core, not one per directory."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


@contextmanager
def unless_chosen(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    A streaming query started inside the block keeps them after the block exits.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
