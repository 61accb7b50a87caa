"""Exact order statistics computed from value counts.

Measurements have a fixed resolution, so a group has a few hundred distinct values regardless of
its row count. Counting them is a map-side aggregation, and only the counts need to be sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column
from skytally.functions.numbers import sample_stddev

QUARTILES = {"median": 0.5, "q25": 0.25, "q75": 0.75}


def explode_measures(measures: Mapping[str, ColumnOrName]) -> Column:
    """Return a generator column that unpivots `measures` into (`measure`, `value`) rows."""
    entries = (
        F.struct(F.lit(name).alias("measure"), as_column(column).alias("value"))
        for name, column in measures.items()
    )
    return F.inline(F.array(*entries))


def value_counts(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Count the occurrences (`copies`) of each non-null `value` per key and `measure`."""
    values = df.select(*keys, explode_measures(measures)).where(
        F.col("value").isNotNull()
    )
    return values.groupBy(*keys, "measure", "value").agg(F.count("*").alias("copies"))


def describe(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute the standard deviation, min, max and quartiles of each measure per key.

    `measures` maps an output prefix to a column: `{"temp": "temp_max"}` produces `temp_std`,
    `temp_min`, `temp_max`, `temp_median`, `temp_q25` and `temp_q75`. Quantiles use the nearest-rank
    method: quantile p of n values is the value at ascending position ceil(p * n).

    Setting `num_partitions` shuffles the input rows once instead of shuffling their value counts
    twice. Use it only when no key can have a very large number of rows.
    """
    group_window = Window.partitionBy(*keys, "measure")
    cumulative_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    value, frequency = F.col("value"), F.col("copies")
    # Partition by key only, so the windows and the final aggregation share one shuffle.
    if num_partitions is None:
        counts = value_counts(df, keys, measures).repartition(*keys)
    else:
        counts = value_counts(df.repartition(num_partitions, *keys), keys, measures)
    ranked = counts.withColumn(
        "position", F.sum(frequency).over(cumulative_window)
    ).withColumns(
        {
            "size": F.sum(frequency).over(group_window),
            "offset": value
            - F.sum(value * frequency).over(group_window)
            / F.sum(frequency).over(group_window),
        }
    )

    def build_aggregates(prefix: str) -> list[Column]:
        matches_measure = F.col("measure") == prefix
        sum_of_squares = F.sum(
            F.when(matches_measure, frequency * F.col("offset") * F.col("offset"))
        )
        columns = {
            "std": sample_stddev(
                sum_of_squares, F.sum(F.when(matches_measure, frequency))
            ),
            "min": F.min(F.when(matches_measure, value)),
            "max": F.max(F.when(matches_measure, value)),
        }
        for name, quantile in QUARTILES.items():
            reaches_quantile = F.col("position") >= quantile * F.col("size")
            columns[name] = F.min(F.when(matches_measure & reaches_quantile, value))
        return [column.alias(f"{prefix}_{name}") for name, column in columns.items()]

    return ranked.groupBy(*keys).agg(
        *(c for prefix in measures for c in build_aggregates(prefix))
    )
