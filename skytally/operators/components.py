"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every task runs union-find on its local edges, and the graph is contracted to the
edges between the resulting groups. Each pass eliminates a constant fraction of the nodes regardless
of topology, so even a single long chain takes a logarithmic number of passes.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.sources.scratch import materialize_with_metric

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in `edges`.

    `edges` has the bigint columns `node` and `other`. A component's ID is one of its node IDs.
    """
    leaders_by_pass: list[DataFrame] = []
    while True:
        roots = _find_local_roots(edges, seed=len(leaders_by_pass))
        node_roots, multi_root_count = materialize_with_metric(
            roots, F.count_if(F.size("roots") > 1)
        )
        leaders_by_pass.append(
            node_roots.select("node", F.array_min("roots").alias("leader"))
        )
        if not multi_root_count:
            break
        edges = node_roots.select(
            F.explode("roots").alias("node"), F.array_min("roots").alias("other")
        )
        edges = edges.where(F.col("node") != F.col("other")).distinct()

    # Join in reverse order, smallest pass first, so that only the final join covers all nodes.
    components = leaders_by_pass.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leaders_by_pass):
        leader_components = components.withColumnRenamed("node", "leader")
        components = leaders.join(leader_components, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its `roots`, one from each edge batch in which it occurs."""

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = find_roots(
                batch["node"].to_numpy(), batch["other"].to_numpy(), seed
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    symmetric_edges = edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge))
    )
    # Any partitioning is correct, so a high-degree node's edges may be split across tasks. Sorting
    # on both columns ensures that a retried task produces the same batches, and so the same roots.
    partitioned_edges = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
        "node", "other"
    )
    local_roots = partitioned_edges.mapInArrow(find_batch_roots, "node long, root long")
    return local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))


def find_roots(
    left: np.ndarray, right: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in an edge batch and, for each, the reachable node with the lowest hash."""
    endpoints = np.concatenate([left, right])
    # The hash is a bijection, so distinct nodes never collide.
    multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    hashes = endpoints.astype(np.uint64) * multiplier
    hashes = (hashes ^ (hashes >> 32)) * multiplier
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    left_roots, right_roots = ranks.reshape(2, -1)
    parent = np.arange(len(first_indices))
    while (left_roots != right_roots).any():
        np.minimum.at(
            parent,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left_roots = parent[left_roots]
        right_roots = parent[right_roots]
    return endpoints[first_indices], endpoints[first_indices][parent]
