"""Working storage that outlives a lost executor: the shared folder in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skytally.session import is_local


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="skytally-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory for the outputs of one run."""
    return f"{_get_shared_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared scratch directory, truncating their lineage."""
    _get_shared_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute an aggregate `metric`, such as a count, in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"] or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
