"""Sigma clipping for means and standard deviations that are robust to outliers.

Clipping operates on each group's value counts. These normally fit in one array, so all iterations
run without another shuffle. High-cardinality groups are clipped in distributed passes instead,
until they converge or are small enough to fit in memory.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.numbers import TOLERANCE, exceeds, sample_stddev
from skytally.operators.distributions import value_counts
from skytally.operators.history import get_usable_rows
from skytally.operators.lookups import Lookup
from skytally.schemas import INT, LONG, NUMBER, PLACE_MONTH, build_schema
from skytally.sources.scratch import materialize

MAX_VALUES_IN_MEMORY = 100_000

_RESULT_COLUMNS = ("kept", "removed", "rounds", "clipped_mean", "clipped_std")
_CLIP_RESULT_SCHEMA = build_schema(kept=LONG, rounds=INT, mean=NUMBER, deviation=NUMBER)


def compute_clipped_profile(
    history: DataFrame,
    sigmas: float = 3.0,
    max_values_in_memory: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per location, month and measure.

    Iteratively removes values more than `sigmas` sample standard deviations from the mean of the
    remaining values, until none are found. `rounds` counts the iterations that removed a value.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation could remove all values")
    keys = [*PLACE_MONTH, "measure"]
    measures = {name: name for name in ("temp_max", "wind_max")}
    counts = value_counts(get_usable_rows(history), PLACE_MONTH, measures)
    counts = counts.withColumn("removed_in", F.lit(None).cast("int"))

    results = []
    while True:
        counts = materialize(counts)
        group_stats = _summarize(counts, keys)
        large_groups = Lookup(
            group_stats.where(F.col("values") > max_values_in_memory), keys
        )
        if not large_groups.size_bytes:
            break
        converged, counts = _clip_large_groups_once(counts, large_groups, keys, sigmas)
        results.append(converged)
    return reduce(DataFrame.unionByName, results, _clip_in_memory(counts, keys, sigmas))


def _is_kept() -> Column:
    return F.col("removed_in").isNull()


def _progress_aggregates() -> list[Column]:
    """Return aggregates for a group's original size and its number of completed clipping rounds."""
    rounds = F.coalesce(F.max("removed_in"), F.lit(0))
    return [F.sum("copies").alias("size"), rounds.alias("rounds")]


def _is_outlier(value: Column, mean: Column, stddev: Column, sigmas: float) -> Column:
    return F.coalesce(exceeds(F.abs(value - mean), sigmas * stddev), F.lit(False))


def _summarize(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = F.when(_is_kept(), F.col("copies"))
    return counts.groupBy(*keys).agg(
        *_progress_aggregates(),
        F.count(weight).alias("values"),
        F.sum(weight).alias("kept"),
        (F.sum(weight * F.col("value")) / F.sum(weight)).alias("clipped_mean"),
    )


def _clip_large_groups_once(
    counts: DataFrame, large_groups: Lookup, keys: Sequence[str], sigmas: float
) -> tuple[DataFrame, DataFrame]:
    """Run one distributed clipping pass over the large groups.

    Returns the results of the large groups that have converged, and all other groups' value counts.
    """
    value = F.col("value")
    mean = F.col("clipped_mean")
    stddev = F.col("clipped_std")
    offset = value - mean
    group_stats = (
        large_groups.join(counts.where(_is_kept()), salt_by="value")
        .groupBy(*large_groups.table.columns)
        .agg(
            sample_stddev(F.sum(F.col("copies") * offset * offset), "kept").alias(
                "clipped_std"
            ),
            F.max_by(value, F.abs(offset)).alias("furthest"),
        )
        .withColumn("is_done", ~_is_outlier(F.col("furthest"), mean, stddev, sigmas))
    )
    stats_lookup = Lookup(group_stats, keys)
    converged = stats_lookup.table.where("is_done").withColumn(
        "removed", F.col("size") - F.col("kept")
    )
    removal_round = F.when(
        _is_outlier(value, mean, stddev, sigmas), F.col("rounds") + 1
    )
    remaining = (
        stats_lookup.join(counts, "left", salt_by="value")
        .where(~F.col("is_done").eqNullSafe(True))
        .withColumn("removed_in", F.coalesce("removed_in", removal_round))
    )
    return converged.select(*keys, *_RESULT_COLUMNS), remaining.select(*counts.columns)


def _clip_in_memory(counts: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Clip each group in NumPy, since column expressions cannot iterate until convergence."""

    @F.arrow_udf(_CLIP_RESULT_SCHEMA)
    def clip(groups: pa.Array) -> pa.Array:
        group_ids = groups.value_parent_indices().to_numpy()
        values, weights = (field.to_numpy() for field in groups.flatten().flatten())
        rounds = np.zeros(len(groups), np.int32)
        while True:
            group_sizes = np.bincount(group_ids, weights).astype(np.int64)
            mean = np.bincount(group_ids, weights * values) / group_sizes
            offset = values - mean[group_ids]
            stddev = np.sqrt(
                np.bincount(group_ids, weights * offset**2)
                / np.maximum(group_sizes - 1, 1)
            )
            is_outlier = np.abs(offset) - sigmas * stddev[group_ids] >= TOLERANCE
            if not is_outlier.any():
                return pa.StructArray.from_arrays(
                    [group_sizes, rounds, mean, stddev], _CLIP_RESULT_SCHEMA.names
                )
            rounds[np.unique(group_ids[is_outlier])] += 1
            group_ids, values, weights = (
                column[~is_outlier] for column in (group_ids, values, weights)
            )

    remaining_counts = F.collect_list(F.when(_is_kept(), F.struct("value", "copies")))
    groups = counts.groupBy(*keys).agg(
        *_progress_aggregates(), remaining_counts.alias("counts")
    )
    return groups.withColumn("clipped", clip("counts")).select(
        *keys,
        "clipped.kept",
        (F.col("size") - F.col("clipped.kept")).alias("removed"),
        (F.col("rounds") + F.col("clipped.rounds")).alias("rounds"),
        F.col("clipped.mean").alias("clipped_mean"),
        F.when(F.col("clipped.kept") > 1, F.col("clipped.deviation")).alias(
            "clipped_std"
        ),
    )
