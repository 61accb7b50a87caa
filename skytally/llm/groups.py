"""Add group aggregates to skewed data, where one group may contain a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a `salt` column by hashing `salt_by` into one bucket per shuffle partition."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)).cast("int")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add `aggregates` to each row, grouping by the non-null `keys`.

    Unlike a window function, this never moves a whole group to one partition. Groups are partially
    aggregated before the shuffle, and each result is replicated only for the salts in its group,
    so small groups add no overhead. `df` is read twice and should be materialized.
    """
    df = with_salt(df, salt_by)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = df.groupBy(*keys).agg(*agg_exprs, F.collect_set("salt").alias("salt"))
    return df.join(groups.withColumn("salt", F.explode("salt")), [*keys, "salt"]).drop(
        "salt"
    )
