"""A Bloom filter of bounded size, built by Spark and probed with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 1 << 25

_MIN_FILTER_BYTES = 1 << 19
# The low bits of a hash select a 64-bit word. Each 6-bit field at these offsets sets one bit in it.
_FIELD_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    words: np.ndarray

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that may be in the set."""
        words = self.words[(hashes & (len(self.words) - 1)).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in _FIELD_SHIFTS:
            indices = indices[
                (words[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)
            ]
        return indices


def build_bloom_filter(
    df: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter from a bigint column.

    Allocates at least one word per row, capped at `max_bytes`, which must be a power of two.
    """
    num_words = (
        min(max(8 << df.count().bit_length(), _MIN_FILTER_BYTES), max_bytes) // 8
    )
    fields = (
        F.shiftrightunsigned(column, shift).bitwiseAND(63) for shift in _FIELD_SHIFTS
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), f.cast("int"))
        for f in fields
    )
    by_word = df.groupBy(F.col(column).bitwiseAND(num_words - 1))
    word_indices, values = by_word.agg(
        F.bit_or(reduce(Column.bitwiseOR, bit_masks))
    ).toArrow()
    words = np.zeros(num_words, np.int64)
    words[word_indices.to_numpy()] = values.to_numpy()
    return BloomFilter(words.view(np.uint64))


def bloom_prefilter(df: DataFrame, key: Column, join_keys: DataFrame) -> DataFrame:
    """Keep rows whose `key` may be in the single-column `join_keys`, without shuffling `df`.

    Use this before an exact join with too many keys to broadcast, to avoid shuffling the rest of
    the corpus. Both keys must have the same type. The false positive rate is at most about 1% for
    up to 20 million keys and increases beyond that.
    """
    bloom_filter = build_bloom_filter(
        join_keys.select(F.xxhash64("*").alias("hash")), "hash"
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                bloom_filter.candidates(batch["hash"].to_numpy().view(np.uint64))
            )

    hashed = df.select(F.xxhash64(key).alias("hash"), F.struct("*").alias("row"))
    return hashed.mapInArrow(filter_batches, hashed.schema).select("row.*")
