"""Window helpers for ordered time series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame of all rows before the current one."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_run_numbers(df: DataFrame, window: WindowSpec, continues: Column) -> DataFrame:
    """Add a `run` number that increments at every row where `continues` is false or null.

    Rows that tie in the window ordering get the same number.
    """
    flagged = df.withColumn("run", F.when(continues, 0).otherwise(1))
    cumulative_window = window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged.withColumn("run", F.sum("run").over(cumulative_window))
