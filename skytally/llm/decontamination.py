"""Detect benchmark items in a corpus, even if their numbers, names and units were changed.

Documents and items are split into token windows (n-grams), both verbatim and as templates, and the
windows are joined by hash. A Bloom filter of the benchmark windows prunes nearly all of the corpus
before the join. Windows that match at the same offset form an alignment. An alignment is valid only
if its template slots map one-to-one: a name or number that recurs in the item is always replaced by
the same value, and distinct values stay distinct. Windows that are mostly slots match too often to
seed an alignment, so they only extend alignments seeded by other windows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skytally.llm.arrays import iter_chunks, decode_texts
from skytally.llm.bloom import build_bloom_filter
from skytally.llm.documents import doc_id, row_key, text_bytes, exclude_rows
from skytally.llm.templates import Canonicaliser, Tokens
from skytally.operators.lookups import Lookup
from skytally.schemas import LONG, build_schema
from skytally.sources.scratch import materialize

_WINDOW_SCHEMA = build_schema(
    template=LONG,
    reading=LONG,
    width=LONG,
    position=LONG,
    tokens=LONG,
    start=LONG,
    end=LONG,
    slot_places=ArrayType(LONG),
    slot_values=ArrayType(LONG),
)

# Takes the tokens, a window width and all window hashes; returns the selected start indices.
_WindowSelector = Callable[[Tokens, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover `min_tokens` tokens of the item, or all of a shorter item.
    Windows have `window` tokens; a shorter item is a single window. Items with fewer than
    `min_item_tokens` tokens are too common to indicate contamination. The same applies to windows
    with fewer than `min_fixed_words` fixed (non-slot) words, unless they extend a window that has
    enough. An item with only such windows must match in full, and an item with no fixed words must
    match verbatim. `min_consistency` is the fraction of an alignment's slots that must map
    consistently, which allows for two numbers in a question being equal by chance.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_fixed_words: int = 3
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Report whether each document contains an item from `benchmark` (`item_id`, `text`).

    Each output row has `doc_id`, `contaminated`, the number of matched `items`, and `row_key`. For
    the item with the most `matched_tokens` (ties broken by smallest id), it also has `item_id`,
    `coverage` (the fraction of the item matched), `changed_slots` (0 for a verbatim copy), and the
    code point range of the matches, from `span_start` to `span_end` (exclusive). These columns are
    null for clean documents.

    Documents with null or empty text are clean, and such items are ignored. Duplicate rows get the
    same result, and duplicate items count once. If the benchmark is empty, all documents are clean.
    """
    doc_keys, matches = _find_benchmark_matches(docs, benchmark, config)
    evidence_cols = (
        "item_id",
        "matched_tokens",
        "coverage",
        "changed_slots",
        "span_start",
        "span_end",
    )
    best_match = F.min(
        F.struct((-F.col("matched_tokens")).alias("rank"), *evidence_cols)
    )
    match_summary = matches.groupBy("row_key").agg(
        F.count("*").alias("items"), best_match.alias("best")
    )
    return doc_keys.join(match_summary, "row_key", "left").select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("items"),
        *(f"best.{name}" for name in evidence_cols),
        "row_key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    return exclude_rows(docs, _find_benchmark_matches(docs, benchmark, config)[1])


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of all documents, and one row per matching (document, item) pair."""
    item_windows = materialize(_build_item_windows(benchmark, config))
    widths = [
        row.item_width for row in item_windows.select("item_width").distinct().collect()
    ]
    bloom_filter = build_bloom_filter(item_windows, "template")
    texts = docs.select(doc_id(), row_key(), text_bytes())
    scanned = _with_windows(
        texts, widths, lambda tokens, width, hashes: bloom_filter.candidates(hashes)
    )
    scanned = materialize(scanned)
    doc_windows = scanned.select("row_key", F.inline("windows"))
    seeds = Lookup(item_windows.where("seeds"), ["template"]).join(
        doc_windows, salt_by="row_key"
    )
    matches = seeds.unionByName(
        _extend_seed_matches(seeds, item_windows.where(~F.col("seeds")), doc_windows)
    )
    is_full_match = F.size("covered") == F.col("item_tokens")
    # Also align the seeds alone, so inconsistent slots in an extension cannot mask contamination.
    alignments = (
        _aggregate_alignments(seeds)
        .union(_aggregate_alignments(matches))
        .where(F.col("telling") | is_full_match)
    )
    return scanned.drop("windows"), _select_contamination_evidence(alignments, config)


def _extend_seed_matches(
    seeds: DataFrame, non_seed_windows: DataFrame, doc_windows: DataFrame
) -> DataFrame:
    """Match the items' `non_seed_windows` only at the offsets established by `seeds`."""
    seed_offsets = seeds.select(
        "row_key", "item_key", "item_reading", _alignment_offset()
    ).distinct()
    candidates = seed_offsets.join(non_seed_windows, ["item_key", "item_reading"])
    aligned = candidates.withColumn("position", F.col("item_position") + F.col("shift"))
    return aligned.drop("shift").join(doc_windows, ["row_key", "position", "template"])


def _alignment_offset() -> Column:
    return (F.col("position") - F.col("item_position")).alias("shift")


def _build_item_windows(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Split benchmark items into token windows.

    `telling` flags windows with enough fixed words, and `seeds` those that can start an alignment.
    """

    def select_full_width_windows(
        tokens: Tokens, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        lengths = np.bincount(tokens.rows)[tokens.rows[: len(hashes)]]
        return np.flatnonzero(np.minimum(lengths, config.window) == width)

    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item_key"), text_bytes()
    )
    widths = range(min(config.min_item_tokens, config.window), config.window + 1)
    windowed_items = _with_windows(items.distinct(), widths, select_full_width_windows)
    windows = windowed_items.select("item_id", "item_key", F.inline("windows"))
    num_fixed_words = F.col("width") - F.size("slot_values")
    is_distinctive = num_fixed_words >= config.min_fixed_words
    by_fixed_words = Window.partitionBy("item_id", "item_key", "reading").orderBy(
        -num_fixed_words, "position"
    )
    is_seed = is_distinctive | (
        (F.row_number().over(by_fixed_words) == 1) & (num_fixed_words > 0)
    )
    window_cols = "reading", "width", "position", "tokens", "slot_places", "slot_values"
    prefixed_cols = (F.col(name).alias(f"item_{name}") for name in window_cols)
    flags = is_distinctive.alias("telling"), is_seed.alias("seeds")
    return windows.select("template", "item_id", "item_key", *prefixed_cols, *flags)


def _with_windows(
    texts: DataFrame, widths: Sequence[int], selector: _WindowSelector
) -> DataFrame:
    """Replace the `text` column with an array of the `windows` chosen by `selector`."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for chunk in iter_chunks(batches):
            row_index_arrays, window_arrays = [], []
            for reading, tokens in enumerate(
                canonicaliser.readings(decode_texts(chunk))
            ):
                for width, hashes in tokens.window_hashes(widths or [1], seed=reading):
                    start_indices = tokens.within_one_text(
                        selector(tokens, width, hashes), width
                    )
                    row_index_arrays.append(tokens.rows[start_indices])
                    window_arrays.append(
                        _build_window_structs(
                            tokens, start_indices, width, hashes, reading
                        )
                    )
            row_indices = np.concatenate(row_index_arrays)
            windows = pa.concat_arrays(window_arrays).take(
                np.argsort(row_indices, kind="stable")
            )
            windows_by_row = _to_list_array(
                windows, np.bincount(row_indices, minlength=len(chunk))
            )
            yield chunk.drop_columns("text").append_column("windows", windows_by_row)

    return texts.mapInArrow(
        extract_windows,
        build_schema(texts.drop("text").schema, windows=ArrayType(_WINDOW_SCHEMA)),
    )


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _build_window_structs(
    tokens: Tokens,
    start_indices: np.ndarray,
    width: int,
    hashes: np.ndarray,
    reading: int,
) -> pa.StructArray:
    """Build one window struct for each token index in `start_indices`."""
    text_start = np.searchsorted(tokens.rows, tokens.rows[start_indices])
    token_indices = start_indices[:, None] + np.arange(width)
    is_slot = tokens.is_slot[token_indices]
    slot_counts = is_slot.sum(axis=1)
    fields = {
        "template": hashes[start_indices].view(np.int64),
        "reading": np.full(len(start_indices), reading),
        "width": np.full(len(start_indices), width),
        "position": start_indices - text_start,
        "tokens": np.searchsorted(tokens.rows, tokens.rows[start_indices], side="right")
        - text_start,
        "start": tokens.starts[start_indices],
        "end": tokens.ends[start_indices + width - 1],
        "slot_places": _to_list_array(
            (token_indices - text_start[:, None])[is_slot], slot_counts
        ),
        "slot_values": _to_list_array(
            tokens.values[token_indices[is_slot]].view(np.int64), slot_counts
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Group matches into alignments, computing `covered` item tokens and slot consistency."""
    slot_mappings = F.arrays_zip("item_slot_places", "item_slot_values", "slot_values")
    keys = (
        "row_key",
        "item_id",
        "item_key",
        "reading",
        "item_tokens",
        "width",
        _alignment_offset(),
    )
    alignments = matches.groupBy(*keys).agg(
        F.collect_set("item_position").alias("firsts"),
        F.array_distinct(F.flatten(F.collect_set(slot_mappings))).alias("slots"),
        F.bool_or("telling").alias("telling"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )

    def count_distinct_values(*fields: str) -> Column:
        values = F.transform(
            "slots", lambda slot: F.xxhash64(*(slot[name] for name in fields))
        )
        return F.size(F.array_distinct(values))

    # A one-to-one mapping has as many distinct pairs as either side has distinct values.
    value_fields = "item_slot_values", "slot_values"
    conflicts = count_distinct_values(*value_fields) - F.least(
        *map(count_distinct_values, value_fields)
    )
    changed = F.filter(
        "slots", lambda slot: slot["item_slot_values"] != slot["slot_values"]
    )
    covered = F.transform(
        "firsts", lambda start: F.sequence(start, start + F.col("width") - 1)
    )
    return alignments.withColumns(
        {
            "consistency": 1 - conflicts / F.greatest(F.size("slots"), F.lit(1)),
            "changed": changed["item_slot_places"],
            "covered": F.array_distinct(F.flatten(covered)),
        }
    )


def _select_contamination_evidence(
    alignments: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return evidence per (document, item) from the tokenisation (`reading`) with best coverage."""

    def count_distinct_positions(column: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(F.array_sort(column)))))

    pair_keys = "row_key", "item_id", "item_key"
    consistent = alignments.where(F.col("consistency") >= config.min_consistency)
    match_stats = consistent.groupBy(*pair_keys, "reading", "item_tokens").agg(
        count_distinct_positions("covered").alias("matched_tokens"),
        count_distinct_positions("changed").alias("changed_slots"),
        F.min("start").alias("span_start"),
        F.max("end").alias("span_end"),
    )
    meets_threshold = F.col("matched_tokens") >= F.least(
        "item_tokens", F.lit(config.min_tokens)
    )
    coverage = (F.col("matched_tokens") / F.col("item_tokens")).alias("coverage")
    evidence = F.struct(
        coverage, "matched_tokens", "changed_slots", "span_start", "span_end"
    )
    best_evidence = F.max_by(evidence, F.struct(coverage, -F.col("reading")))
    best_matches = (
        match_stats.where(meets_threshold)
        .groupBy(*pair_keys)
        .agg(best_evidence.alias("best"))
    )
    return best_matches.select("row_key", "item_id", "best.*")
