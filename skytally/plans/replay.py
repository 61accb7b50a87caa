"""Replay a stored table as a stream until all of its rows are processed.

A table's files may not be in arrival order, so reading a few per micro-batch would make on-time
readings appear late. A table is therefore either read as one batch or first sliced by arrival time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import SECONDS_PER_DAY, time_bucket
from skytally.schemas import LONG, build_schema
from skytally.sources.files import Location
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import new_workspace
from skytally.sources.tables import stream_table
from skytally.sources.topics import stream_parquet
from skytally.streaming.running import StreamRun

SLICE_SECONDS = 7 * SECONDS_PER_DAY


@dataclass(frozen=True)
class Replay:
    """A table's streaming source, the run that processes it, and a new output directory."""

    source: DataFrame
    run: StreamRun
    output: str


def replay(
    spark: SparkSession, data_dir: str, table_name: str, workspace_name: str
) -> Replay:
    """Prepare to replay an input table as a single batch."""
    workspace = new_workspace(spark, workspace_name)
    run = StreamRun(spark, f"{workspace}/checkpoint")
    return Replay(stream_table(spark, data_dir, table_name), run, f"{workspace}/output")


def replay_in_slices(
    df: DataFrame, workspace: str, slice_seconds: int = SLICE_SECONDS
) -> Iterator[DataFrame]:
    """Replay `df` in time slices of `arrived_at`, yielding the stream after adding each slice.

    Process each yielded stream to completion with the same checkpoint. A watermarked query then
    holds state for at most one slice, regardless of the time range of the data.
    """
    spark = df.sparkSession
    staging_dir, source_dir = (
        Location(spark, workspace) / name for name in ("waiting", "inbox")
    )
    sliced_df = df.withColumn("slice", time_bucket("arrived_at", slice_seconds))
    TableLayout(build_schema(df.schema, slice=LONG), partitions=("slice",)).write(
        sliced_df, staging_dir.path
    )
    source_dir.make_folder()
    slice_ids = (
        name.removeprefix("slice=")
        for name in staging_dir.names()
        if name.startswith("slice=")
    )
    for slice_id in sorted(slice_ids, key=int):
        (staging_dir / f"slice={slice_id}").move_to(source_dir / slice_id)
        yield stream_parquet(spark, (source_dir / "*").path, df.schema)
