"""Shuffle partition sizing that keeps the rows per task bounded as a table grows."""

import math

from pyspark.sql import DataFrame

# Sorting or grouping this many weather rows takes roughly 100 MB.
ROWS_PER_TASK = 750_000


def choose_num_partitions(df: DataFrame, count: int | None = None) -> int:
    """Return a partition count that bounds partition size and is a multiple of the core count.

    If `count` is omitted, this runs `df.count()`, which is cheapest on an unfiltered stored table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    count = df.count() if count is None else count
    return cores * max(1, math.ceil(count / (cores * ROWS_PER_TASK)))
