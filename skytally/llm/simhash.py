"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (LSH).

A fingerprint is the bitwise majority vote of a text's shingle hashes (Charikar, 2002). Texts match
when the Hamming distance between their fingerprints is small.

There are no false negatives (Pagh, "Locality-sensitive hashing without false negatives", 2016). For
a radius `r`, each bit position is assigned a non-zero vector of `r + 1` bits, and each such vector
`v` defines a mask of the positions whose vector has an odd dot product with `v`. Any `r` vectors
are orthogonal to some `v`, so some mask excludes every bit in which two matching fingerprints
differ, and they collide in that mask's hash table. Oversized buckets are split by applying the
same scheme to the bits their mask excludes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import iter_chunks
from skytally.llm.documents import (
    doc_id,
    id_sort_fields,
    row_key,
    select_kept_rows,
    text_bytes,
)
from skytally.llm.groups import with_group_aggregates
from skytally.operators.components import connected_components, find_roots
from skytally.operators.lookups import Lookup
from skytally.sources.scratch import materialize

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_BATCH_SIZE = 128


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and matching.

    Texts match if the fingerprints of their `shingle_words`-grams differ in at most `max_distance`
    bits. There are `2 ** (max_distance + 1) - 1` hash tables. `bucket_size` is the largest bucket
    that is compared pairwise; it affects performance, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError("shingles need a word, and a distance cannot be negative")
        if self.bucket_size < 2**self.max_distance:
            raise ValueError("bucket_size must be at least 2 ** max_distance")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0. Tied bits are set to 0.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def build_covering_masks(base_mask: int, radius: int) -> list[int]:
    """Build masks extending `base_mask` so that any `radius` other bits are all unset in some mask.

    Masks are signed 64-bit integers.
    """
    vectors = range(1, 2 ** (radius + 1))
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    free_bits = [bit for bit in bits if not bit & base_mask]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        base_mask
        | sum(bit for bit in free_bits if (vector_by_bit[bit] & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Each row has `doc_id`, `fingerprint` (a bigint), `component_id` (the smallest id in its
    component), `component_size`, `kept` (whether it represents the component) and `row_key`.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Null ids sort
    last. Rows with the same id and text all count towards the size and share one `kept` value.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes = [
                fingerprint(text, config.shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "node", pa.array(hashes, pa.int64())
            )

    texts = docs.select(doc_id(), row_key(), text_bytes())
    hashed = materialize(
        texts.mapInArrow(hash_partition, "doc_id long, row_key string, node long")
    )
    components = Lookup(cluster_fingerprints(hashed.select("node"), config), ["node"])
    clustered = components.join(hashed, "left", salt_by="row_key")
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "node"))
    )
    grouped = with_group_aggregates(
        clustered,
        ["component"],
        "row_key",
        first=F.min(F.struct(*id_sort_fields())),
        size=F.count("*"),
    )
    return grouped.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
        (F.col("row_key") == F.col("first.row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return exactly one row per `find_near_duplicates` component, with all its columns."""
    return select_kept_rows(docs, find_near_duplicates(docs, config))


def cluster_fingerprints(
    nodes: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the `component` of each fingerprint in `node` that matches a different fingerprint."""
    entries = materialize(nodes.distinct()).withColumn("mask", F.lit(0).cast("long"))
    edges, masks_to_refine = [], [0]
    while masks_to_refine:
        entries = _assign_lsh_buckets(entries, masks_to_refine, config.max_distance)
        bucket_sizes = (
            entries.groupBy("mask", "bucket").count().where(F.col("count") > 1)
        )
        entries = materialize(Lookup(bucket_sizes, ["mask", "bucket"]).join(entries))
        is_oversized = F.col("count") > config.bucket_size
        buckets = (
            entries.where(~is_oversized)
            .groupBy("mask", "bucket")
            .agg(F.collect_list("node"))
        )
        find_edges = partial(_find_bucket_edges, config.max_distance)
        edges.append(
            buckets.drop("mask", "bucket").mapInArrow(
                find_edges, "node long, other long"
            )
        )
        entries = entries.where(is_oversized)
        # Safe to collect: the config bounds the number of masks regardless of the data.
        masks_to_refine = [
            row.mask for row in entries.select("mask").distinct().collect()
        ]
    # The edges a task emits depend on its bucket order. Materialize them so that a retry after
    # executor loss cannot mix edges from different attempts.
    return connected_components(materialize(reduce(DataFrame.union, edges)))


def _assign_lsh_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each `node` to a `bucket` in every hash table that refines its current `mask`."""
    families = [
        F.lit(build_covering_masks(mask, radius)).cast("array<long>") for mask in masks
    ]
    refined = F.map_from_arrays(F.lit(masks).cast("array<long>"), F.array(*families))[
        F.col("mask")
    ]
    exploded = entries.select("node", F.explode(refined).alias("mask"))
    # Two tables can share a refined mask, so deduplicate. The first round has no duplicates.
    exploded = exploded if masks == [0] else exploded.distinct()
    return exploded.withColumn("bucket", F.col("node").bitwiseAND(F.col("mask")))


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Connect matching fingerprints in each bucket, with one edge per fingerprint, not per pair."""
    chunks = (pa.table(batch).to_batches(_BUCKET_BATCH_SIZE) for batch in batches)
    for buckets in chain.from_iterable(chunks):
        nodes = pc.list_flatten(buckets[0]).to_numpy()
        bucket_sizes = pc.list_value_length(buckets[0]).to_numpy()
        idx = np.arange(len(nodes))
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        left, right = [nodes[:0]], [nodes[:0]]
        for step in range(1, bucket_sizes.max(initial=0)):
            idx = idx[idx + step < bucket_end[idx]]
            hits = idx[
                np.bitwise_count((nodes[idx] ^ nodes[idx + step]).view(np.uint64))
                <= radius
            ]
            left.append(nodes[hits])
            right.append(nodes[hits + step])
        linked_nodes, roots = find_roots(np.concatenate(left), np.concatenate(right))
        yield pa.record_batch({"node": linked_nodes, "other": roots}).filter(
            linked_nodes != roots
        )
