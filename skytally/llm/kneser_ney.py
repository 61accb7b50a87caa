"""A trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is a table of trigram counts, sharded by the *middle* token. This co-locates everything
needed to smooth `P(c | a b)` in the shard of `b`: the counts for the context `a b`, and the
continuation counts for `b`. The number of shards grows with the training data. A token that is too
frequent for one shard is split across several by `c`, and its context totals are replicated to each.
Only the discounts, the vocabulary and the unigram level are broadcast, at about 24 bytes per word.

To score a corpus, the trigrams of each block of documents are shuffled to their shards and joined
with the counts. Each shard returns one partial sum per document. Trigrams are sorted and compressed
to a few bytes each before the shuffle. A hot shard is replicated as many times as its load requires
(each replica is a `lane`), so the work per task does not grow with the corpus.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import iter_chunks, lookup_sorted, merge_counts, run_start_mask
from skytally.llm.documents import text_bytes
from skytally.llm.packing import (
    pack_numbers,
    pack_pairs,
    pack_byte_planes,
    pack_table,
    unpack_numbers,
    unpack_pairs,
    unpack_byte_planes,
    unpack_table,
)
from skytally.llm.vocabulary import (
    ANY_TOKEN,
    BOUNDARY_TOKEN,
    Vocabulary,
    build_vocabulary,
)
from skytally.schemas import LONG, NUMBER, build_schema
from skytally.sources.scratch import materialize

WORDS_PER_SHARD = 1 << 20
TRIGRAMS_PER_LANE = 1 << 24
# An out-of-vocabulary word is modeled as one of this many equally likely words of the same shape.
WORDS_PER_SHAPE = 100_000

# Fallback discounts for counts of 0, 1, 2 and 3+, used when the counts of counts give no estimate.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Counts of counts use one bin each for 0 to 4, and one for 5+.
_COUNT_CLASSES = 6
# A document's index within its block must fit in 16 bits.
_BLOCK_BYTES, _BLOCK_ROWS = 1 << 24, 1 << 16
_KEY_BATCH_SIZE = 1 << 16
# Surprisals are summed in fixed point, so the result does not depend on summation order.
_FIXED_POINT_STEP = 2.0**-12
# Shard results are sparse: each entry packs a document index above a fixed-point sum this wide.
_SUM_BITS = 48
# Sentinel shard id for a block's manifest (its document list), shuffled alongside its trigrams.
_MANIFEST_SHARD = -1
# Bit masks for the two 32-bit fields of a packed pair.
_UPPER, _LOWER = 0xFFFF_FFFF << 32, 0xFFFF_FFFF
# Approximate minimum number of shards, so that scoring is parallel even for a small model.
_MIN_SHARDS = 64
_COUNTS_SCHEMA = "shard long, grams binary, firsts binary, counts binary"

_BinFn = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


class _Counts(NamedTuple):
    """N-gram counts, keyed by the packed (middle, last) token pair and the first token."""

    pairs: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "_Counts":
        return _Counts(*(column[mask] for column in self))


_EMPTY_COUNTS = _Counts(
    np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
)


@dataclass(frozen=True)
class Sharding:
    """Maps each middle token to its `first` shard and the number of shards (`pieces`) it spans."""

    first: np.ndarray
    pieces: np.ndarray

    @classmethod
    def balanced(cls, uses: np.ndarray, words_per_shard: int) -> "Sharding":
        """Build evenly sized shards from the token frequencies in the training text."""
        shard_size = min(words_per_shard, uses.sum() // _MIN_SHARDS + 1)
        first = (np.cumsum(uses) - uses) // shard_size
        pieces = uses // shard_size + 1
        dtype = np.min_scalar_type((first + pieces).max())
        return cls(first.astype(dtype), pieces.astype(dtype))

    @property
    def shards(self) -> int:
        """The number of shards."""
        return int((self.first + self.pieces).max())

    def is_split(self, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose context spans multiple shards."""
        return self.pieces[_middle_tokens(pairs)] > 1

    def shard_of(self, pairs: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        middle = _middle_tokens(pairs)
        return self.first[middle] + _last_tokens(pairs) % self.pieces[middle]

    def deal(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition `pairs`, yielding each non-empty shard's id and indices, sorted by pair."""
        shard_ids = np.empty(len(pairs), self.first.dtype)
        for start in range(0, len(pairs), _KEY_BATCH_SIZE):
            batch_slice = slice(start, start + _KEY_BATCH_SIZE)
            shard_ids[batch_slice] = self.shard_of(pairs[batch_slice])
        order = np.argsort(shard_ids, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(shard_ids[order]))
        )[1:]:
            yield int(shard_ids[indices[0]]), indices[np.argsort(pairs[indices])]


def _extract_trigrams(
    block: pa.RecordBatch, vocabulary: Vocabulary, training: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's trigrams as (middle, last) pairs, first tokens and document indices."""
    parts, row_offset = [], 0
    for chunk in iter_chunks([block]):
        tokens, rows = vocabulary.encode(chunk["text"].to_pylist())
        if training:
            keep_mask = tokens != vocabulary.stutter
            tokens, rows = tokens[keep_mask], rows[keep_mask]
        word_counts = np.bincount(rows, minlength=len(chunk))
        # Prefix each text with two boundary tokens; the first also terminates the previous text.
        padded = np.full(len(tokens) + 2 * len(chunk) + 2, BOUNDARY_TOKEN, np.uint64)
        padded[np.arange(len(tokens)) + 2 * rows + 2] = tokens
        first = padded[:-2]
        middle = padded[1:-1]
        last = padded[2:]
        doc_idx = np.repeat(
            np.arange(len(chunk), dtype=np.uint16) + row_offset, word_counts + 2
        )
        valid = (middle != BOUNDARY_TOKEN) | (last != BOUNDARY_TOKEN)
        parts.append(
            (
                (middle << 32 | last)[valid],
                first[valid].astype(np.uint32),
                doc_idx[valid],
            )
        )
        row_offset += len(chunk)
    return tuple(np.concatenate(column) for column in zip(*parts))


def _trigram_histogram(
    docs: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    bin_fn: Callable[[np.ndarray], np.ndarray],
    num_bins: int,
) -> np.ndarray:
    """Count the documents' trigrams per bin."""

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            yield bin_fn(_extract_trigrams(chunk, vocabulary.value, training=False)[0])

    return _count_bins(docs.select(text_bytes()), assign_bins, num_bins)


def _count_bins(df: DataFrame, bin_fn: _BinFn, num_bins: int) -> np.ndarray:
    """Build a histogram of the bin indices yielded by `bin_fn` across all partitions."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_bins, np.int64)
        for bins in bin_fn(batches):
            np.add.at(totals, bins, 1)
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "tally": totals[totals > 0]}
        )

    summed = (
        df.mapInArrow(count_partition, "place long, tally long")
        .groupBy("place")
        .sum("tally")
    )
    bin_indices, bin_counts = (column.to_numpy() for column in summed.toArrow())
    totals = np.zeros(num_bins, np.int64)
    totals[bin_indices] = bin_counts
    return totals


def _merge_ngram_counts(parts: Iterable[_Counts]) -> _Counts:
    """Sum the counts by n-gram and return them in sorted n-gram order."""
    pairs, firsts, counts = (np.concatenate(column) for column in zip(*parts))
    unique_pairs, ranks = np.unique(pairs, return_inverse=True)
    keys, counts = merge_counts([(ranks.astype(np.uint64) << 32 | firsts, counts)])
    return _Counts(unique_pairs[keys >> 32], keys & _LOWER, counts)


def _serialize_counts(shard: int, grams: _Counts) -> pa.RecordBatch:
    record = {
        "shard": shard,
        "grams": pack_pairs(grams.pairs),
        "firsts": pack_byte_planes(grams.firsts),
        "counts": pack_byte_planes(grams.counts),
    }
    return pa.RecordBatch.from_pylist([record])


def _deserialize_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _Counts]]:
    for record in (record for batch in batches for record in batch.to_pylist()):
        firsts = unpack_byte_planes(record["firsts"])
        counts = unpack_byte_planes(record["counts"])
        yield record["shard"], _Counts(
            unpack_pairs(record["grams"]), firsts, counts.view(np.int64)
        )


def _sum_counts_by_shard(partial_counts: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per shard and materialize the result."""

    def merge(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total, buffer, num_buffered = _EMPTY_COUNTS, [], 0
        for _, part in _deserialize_counts(batches):
            buffer.append(part)
            num_buffered += len(part[0])
            if num_buffered > max(WORDS_PER_SHARD, len(total[0])):
                total = _merge_ngram_counts([total, *buffer])
                buffer = []
                num_buffered = 0
        yield _serialize_counts(key[0].as_py(), _merge_ngram_counts([total, *buffer]))

    return materialize(
        partial_counts.groupBy("shard").applyInArrow(merge, _COUNTS_SCHEMA)
    )


def _continuation_counts(trigrams: _Counts) -> _Counts:
    """Count the distinct tokens that precede each suffix bigram of the trigrams."""
    pairs, counts = np.unique(trigrams.pairs, return_counts=True)
    return _Counts(pairs, np.full_like(pairs, ANY_TOKEN), counts)


def _middle_tokens(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> 32).astype(np.intp)


def _last_tokens(pairs: np.ndarray) -> np.ndarray:
    return (pairs & _LOWER).astype(np.intp)


def _count_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, _COUNT_CLASSES - 1)


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams per count."""
    n = counts_of_counts
    if n[1:5].all():
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(_DEFAULT_DISCOUNTS)


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters shared by all shards."""

    unigram_probabilities: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: per-shard `counts`, and context statistics (`contexts`) for split tokens."""

    shared_vocabulary: Broadcast[Vocabulary]
    sharding: Broadcast[Sharding]
    counts: DataFrame
    contexts: DataFrame
    smoothing: Broadcast[SmoothingParams]

    @property
    def vocabulary(self) -> Vocabulary:
        """The model's vocabulary."""
        return self.shared_vocabulary.value


def train(docs: DataFrame, words_per_shard: int = WORDS_PER_SHARD) -> LanguageModel:
    """Train a model on all trigrams in `text`. An empty corpus gives a uniform distribution.

    The vocabulary includes every word seen at least twice. `words_per_shard` only affects task size.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    vocabulary = broadcast(build_vocabulary(docs))
    vocab_size = vocabulary.value.size
    token_counts = _trigram_histogram(docs, vocabulary, _middle_tokens, vocab_size)
    sharding = broadcast(Sharding.balanced(token_counts, words_per_shard))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_chunks(batches, _BLOCK_BYTES, _BLOCK_ROWS):
            pairs, firsts, _ = _extract_trigrams(block, vocabulary.value, training=True)
            for shard, indices in sharding.value.deal(pairs):
                trigrams = _Counts(
                    pairs[indices], firsts[indices], np.ones(len(indices), np.int64)
                )
                yield _serialize_counts(shard, _merge_ngram_counts([trigrams]))

    counts = _sum_counts_by_shard(
        docs.select(text_bytes()).mapInArrow(count_trigrams, _COUNTS_SCHEMA)
    )
    contexts = _aggregate_split_contexts(counts, sharding)
    smoothing = broadcast(_fit_smoothing(counts, vocab_size))
    return LanguageModel(vocabulary, sharding, counts, contexts, smoothing)


def _compute_context_stats(trigrams: _Counts) -> _Counts:
    """Compute context statistics for the trigrams and their suffix bigrams.

    Each key is a context with a statistic id in place of the last token. Id 0 is the context's
    total count; 1, 2 and 3 count the distinct tokens that follow it once, twice and 3+ times.
    """
    stats = []
    for pairs, firsts, counts in (trigrams, _continuation_counts(trigrams)):
        middles = pairs & _UPPER
        classes = np.minimum(counts, 3).astype(np.uint64)
        stats.append(_merge_ngram_counts([_Counts(middles, firsts, counts)]))
        stats.append(
            _merge_ngram_counts(
                [_Counts(middles | classes, firsts, np.ones_like(counts))]
            )
        )
    return _merge_ngram_counts(stats)


def _aggregate_split_contexts(
    counts: DataFrame, sharding: Broadcast[Sharding]
) -> DataFrame:
    """Sum each split token's context stats in its first shard, then replicate to all its shards."""

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, trigrams in _deserialize_counts(batches):
            middle = _middle_tokens(trigrams.pairs)
            for token in np.unique(middle[sharding.value.is_split(trigrams.pairs)]):
                stats = _compute_context_stats(trigrams.where(middle == token))
                yield _serialize_counts(int(sharding.value.first[token]), stats)

    def replicate_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_shard, stats in _deserialize_counts(batches):
            for offset in range(sharding.value.pieces[_middle_tokens(stats.pairs)[0]]):
                yield _serialize_counts(first_shard + offset, stats)

    totals = _sum_counts_by_shard(
        counts.mapInArrow(compute_partial_stats, _COUNTS_SCHEMA)
    )
    return materialize(totals.mapInArrow(replicate_stats, _COUNTS_SCHEMA))


def _fit_smoothing(counts: DataFrame, tokens: int) -> SmoothingParams:
    """Fit smoothing parameters from global counts of counts and unigram continuation counts."""

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, trigrams in _deserialize_counts(batches):
            bigrams = _continuation_counts(trigrams)
            yield _last_tokens(bigrams.pairs)
            yield tokens + _count_class(bigrams.counts)
            yield tokens + _COUNT_CLASSES + _count_class(trigrams.counts)

    histogram = _count_bins(counts, assign_bins, tokens + 2 * _COUNT_CLASSES)
    continuations, bigram_classes, trigram_classes = np.split(
        histogram, [tokens, tokens + _COUNT_CLASSES]
    )
    unigram_classes = np.bincount(_count_class(continuations), minlength=_COUNT_CLASSES)
    discounts = estimate_discounts(unigram_classes)[np.minimum(continuations, 3)]
    weights = (
        continuations - discounts + discounts.sum() / tokens
        if continuations.any()
        else np.ones(tokens)
    )
    return SmoothingParams(
        weights / weights.sum(),
        estimate_discounts(bigram_classes),
        estimate_discounts(trigram_classes),
    )


class _NgramLevel:
    """Discounted probabilities and per-context backoff weights for one n-gram order of a shard."""

    def __init__(self, ngrams: _Counts, stats: _Counts, discounts: np.ndarray):
        contexts = stats.pairs & _UPPER | stats.firsts
        classes = _last_tokens(stats.pairs)
        self._contexts = contexts[classes == 0]
        totals = stats.counts[classes == 0]
        backoff_mass = stats.counts * discounts[classes]
        self._left_over = (
            np.bincount(np.searchsorted(self._contexts, contexts), backoff_mass)
            / totals
        )
        pairs, firsts, counts = ngrams
        self._pairs = pairs[run_start_mask(pairs)]
        self._ranks = np.arange(len(self._pairs))
        self._grams = self._keys(pairs, firsts)
        discounted = counts - discounts[np.minimum(counts, 3)]
        self._shares = (
            discounted
            / totals[np.searchsorted(self._contexts, pairs & _UPPER | firsts)]
        )

    def _keys(self, pairs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Build each n-gram's lookup key from its pair's rank in this shard and its first token."""
        ranks = lookup_sorted(self._pairs, self._ranks, pairs, len(self._pairs))
        return ranks.astype(np.uint64) << 32 | firsts

    def interpolate(
        self, pairs: np.ndarray, firsts: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        """Return n-gram probabilities interpolated with the lower-order probabilities."""
        backoff = lookup_sorted(
            self._contexts, self._left_over, pairs & _UPPER | firsts, 1.0
        )
        discounted_probs = lookup_sorted(
            self._grams, self._shares, self._keys(pairs, firsts), 0.0
        )
        return discounted_probs + backoff * lower


def _replicate_shards(model: LanguageModel, replica_counts: list[int]) -> DataFrame:
    """Replicate each shard's count and context rows, once per `lane`."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            for replica in range(replica_counts[record["shard"][0].as_py()]):
                yield record.append_column("lane", [replica])

    counts = model.counts.withColumn("is_context", F.lit(False))
    model_rows = counts.union(model.contexts.withColumn("is_context", F.lit(True)))
    return model_rows.mapInArrow(replicate, build_schema(model_rows.schema, lane=LONG))


def _build_shard_requests(
    vocabulary: Broadcast[Vocabulary],
    sharding: Broadcast[Sharding],
    replica_counts: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's manifest and its trigrams by shard. The block id is the manifest hash."""
    for block in iter_chunks(batches, _BLOCK_BYTES, _BLOCK_ROWS):
        pairs, firsts, doc_idx = _extract_trigrams(
            block, vocabulary.value, training=False
        )
        lengths = np.bincount(doc_idx, minlength=len(block))
        manifest = pack_table(
            pa.table(block.drop_columns("text")).append_column("tokens", [lengths])
        )
        block_id = hashlib.sha256(manifest).digest()
        salt = int.from_bytes(block_id[:7])
        requests = [
            {
                "block": block_id,
                "shard": _MANIFEST_SHARD,
                "cell": manifest,
                "grams": b"",
                "lane": salt,
            }
        ]
        requests += [
            {
                "block": block_id,
                "shard": shard,
                "cell": pack_byte_planes(
                    firsts[indices].astype(np.uint64) << 32 | doc_idx[indices]
                ),
                "grams": pack_pairs(pairs[indices]),
                "lane": salt % replica_counts[shard],
            }
            for shard, indices in sharding.value.deal(pairs)
        ]
        yield pa.RecordBatch.from_pylist(requests)


def _build_ngram_levels(
    model_rows: pa.Table, sharding: Sharding, smoothing: SmoothingParams
) -> tuple[_NgramLevel, _NgramLevel]:
    """Build the bigram and trigram levels for one shard."""

    def read_counts(is_context: bool) -> list[_Counts]:
        filtered = model_rows.filter(pc.equal(model_rows["is_context"], is_context))
        return [counts for _, counts in _deserialize_counts(filtered.to_batches())]

    trigrams = next(iter(read_counts(is_context=False)), _EMPTY_COUNTS)
    unsplit = trigrams.where(~sharding.is_split(trigrams.pairs))
    contexts = _merge_ngram_counts(
        [_compute_context_stats(unsplit), *read_counts(is_context=True)]
    )
    return (
        _NgramLevel(
            _continuation_counts(trigrams), contexts, smoothing.bigram_discounts
        ),
        _NgramLevel(trigrams, contexts, smoothing.trigram_discounts),
    )


def _score_shard_requests(
    vocabulary: Broadcast[Vocabulary],
    sharding: Broadcast[Sharding],
    smoothing: Broadcast[SmoothingParams],
    requests: pa.Table,
    own: pa.Table,
) -> pa.Table:
    """Score each block's trigrams against one shard (`own`), summing surprisal per document."""
    packed_pairs = requests["grams"]
    requests = requests.select(["block", "shard", "cell"])
    if not len(requests) or requests["shard"][0].as_py() == _MANIFEST_SHARD:
        return requests
    bigram_level, trigram_level = _build_ngram_levels(
        own, sharding.value, smoothing.value
    )
    partial_sums = []
    for packed, payload in zip(packed_pairs, requests["cell"]):
        pairs = unpack_pairs(packed.as_py())
        first_and_doc = unpack_byte_planes(payload.as_py())
        last = _last_tokens(pairs)
        doc_idx = (first_and_doc & _LOWER).astype(np.intp)
        probs = smoothing.value.unigram_probabilities[last]
        probs = bigram_level.interpolate(pairs, np.full_like(pairs, ANY_TOKEN), probs)
        probs = trigram_level.interpolate(pairs, first_and_doc >> 32, probs)
        surprisal = vocabulary.value.is_unknown(last) * math.log(
            WORDS_PER_SHAPE
        ) - np.log(probs)
        scaled_sums = np.bincount(doc_idx, np.rint(surprisal / _FIXED_POINT_STEP))
        nonzero = np.flatnonzero(scaled_sums).astype(np.uint64)
        partial_sums.append(
            pack_numbers(nonzero << _SUM_BITS | scaled_sums[nonzero].astype(np.uint64))
        )
    return requests.set_column(2, "cell", pa.array(partial_sums))


def _sum_shard_scores(shard_scores: pa.Table) -> pa.Table:
    """Sum a block's per-shard surprisals and attach the totals to its manifest."""
    payloads = dict(
        zip(shard_scores["shard"].to_pylist(), shard_scores["cell"].to_pylist())
    )
    manifest = unpack_table(payloads.pop(_MANIFEST_SHARD))
    scaled_sums = np.zeros(len(manifest), np.uint64)
    for partial_sums in map(unpack_numbers, payloads.values()):
        scaled_sums[partial_sums >> _SUM_BITS] += partial_sums & (2**_SUM_BITS - 1)
    return manifest.select(["row", "tokens"]).append_column(
        "surprisal", [scaled_sums * _FIXED_POINT_STEP]
    )


def score(
    docs: DataFrame, model: LanguageModel, trigrams_per_lane: int = TRIGRAMS_PER_LANE
) -> DataFrame:
    """Replace `text` with its token count (`tokens`) and its `perplexity` under `model`.

    Tokens are the words plus an end-of-text marker. A text without words has zero tokens and a
    null perplexity. All other columns of `docs` go through the shuffle, so select only those needed.
    """
    vocabulary = model.shared_vocabulary
    sharding = model.sharding
    num_shards = sharding.value.shards
    loads = _trigram_histogram(
        docs, vocabulary, lambda pairs: sharding.value.shard_of(pairs), num_shards
    )
    replica_counts = [math.ceil(load / trigrams_per_lane) for load in loads]
    rows = docs.select(F.struct(*docs.drop("text").columns).alias("row"), text_bytes())
    # Sort deterministically so that a retried task produces the same blocks.
    rows = rows.sortWithinPartitions(F.xxhash64("row", "text"))
    # A unique row id gives blocks of duplicate rows distinct manifests, and so distinct block ids.
    rows = rows.withColumn("place", F.monotonically_increasing_id())

    build_requests = partial(
        _build_shard_requests, vocabulary, sharding, replica_counts
    )
    score_requests = partial(
        _score_shard_requests, vocabulary, sharding, model.smoothing
    )
    payload_schema = "block binary, shard long, cell binary"
    shard_scores = (
        rows.mapInArrow(build_requests, f"{payload_schema}, grams binary, lane long")
        .groupBy("shard", "lane")
        .cogroup(_replicate_shards(model, replica_counts).groupBy("shard", "lane"))
        .applyInArrow(
            lambda requests, own: score_requests(requests, own), payload_schema
        )
    )
    totals_schema = build_schema(
        row=rows.schema["row"].dataType, tokens=LONG, surprisal=NUMBER
    )
    scored = shard_scores.groupBy("block").applyInArrow(
        _sum_shard_scores, totals_schema
    )
    perplexity = F.exp(F.try_divide("surprisal", "tokens"))
    return scored.select("row.*", "tokens", perplexity.alias("perplexity"))
