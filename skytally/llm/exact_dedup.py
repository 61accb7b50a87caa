"""Exact deduplication of new documents against a historical corpus, using a minimal perfect hash.

Texts are duplicates if they are identical after removing all ASCII whitespace. The canonical row of
a duplicate group is the one with the most code points, with ties broken by smallest id.

Distinct historical digests are indexed once, in shards. Each slot of a shard's perfect hash stores
a full digest and the `row_key` of its canonical historical row. A digest that matches its slot byte
for byte maps to that row; unmatched digests are grouped among themselves. Finally, each candidate
duplicate is compared with the text of the row it maps to, so equality never relies on a hash alone.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.bloom import bloom_prefilter
from skytally.llm.documents import (
    WHITE_SPACE,
    doc_id,
    id_sort_fields,
    row_key,
    select_kept_rows,
    text_or_empty,
)
from skytally.llm.groups import with_salt, with_group_aggregates
from skytally.llm.perfect_hash import NO_SLOT, build_levels, lookup_slots
from skytally.operators.lookups import Lookup
from skytally.schemas import BOOLEAN, STRING, build_schema
from skytally.sources.scratch import materialize

DIGESTS_PER_SHARD = 4096

# Hashes normalised text to a 32-byte digest.
DigestFn = Callable[[Column], Column]

_INDEX_SCHEMA = "shard long, shards long, levels array<binary>, digests binary, winners array<string>"


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of `text`. This is the default digest function."""
    return F.unhex(F.sha2(text, 256))


def _normalised_text() -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, text_or_empty()
    )


def _compute_digests(
    docs: DataFrame, digest: DigestFn, *extra_cols: Column
) -> DataFrame:
    length = F.length(text_or_empty()).alias("length")
    return docs.select(
        doc_id(),
        row_key(),
        length,
        digest(_normalised_text()).alias("digest"),
        *extra_cols
    )


def _canonical_row_agg() -> Column:
    return F.min(F.struct((-F.col("length")).alias("brevity"), *id_sort_fields()))


def _shard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def build_index(history: DataFrame, digest: DigestFn = sha256) -> DataFrame:
    """Build the digest index of a corpus, one row per shard. Write it to Parquet to reuse it."""
    return _build_index_from_digests(materialize(_compute_digests(history, digest)))


def _build_index_from_digests(doc_digests: DataFrame) -> DataFrame:
    shards = max(1, math.ceil(doc_digests.count() / DIGESTS_PER_SHARD))

    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _digests_to_keys(b"".join(entries["digest"].to_pylist()))
        levels = build_levels(keys)
        slot_order = np.argsort(lookup_slots(keys, levels))
        row = {
            "shard": entries["shard"][0].as_py(),
            "shards": shards,
            "levels": levels,
            "digests": keys[slot_order].tobytes(),
            "winners": entries["winner"].take(slot_order).to_pylist(),
        }
        return pa.Table.from_pylist([row])

    entries = doc_digests.groupBy("digest").agg(
        _canonical_row_agg()["row_key"].alias("winner")
    )
    by_shard = entries.withColumn("shard", _shard_id(shards)).groupBy("shard")
    return materialize(by_shard.applyInArrow(build_shard, _INDEX_SCHEMA))


def _probe_shard(probes: pa.Table, index: pa.Table) -> pa.Table:
    """Look up digests in a shard, replacing `anchor` with the indexed row key on a match."""
    canonical_row_keys = pa.nulls(len(probes), pa.string())
    for shard in index.to_pylist():
        keys = _digests_to_keys(b"".join(probes["digest"].to_pylist()))
        slots = lookup_slots(keys, shard["levels"])
        is_unmatched = (slots == NO_SLOT) | (
            _digests_to_keys(shard["digests"])[slots] != keys
        ).any(axis=1)
        canonical_row_keys = pa.array(shard["winners"]).take(
            pa.array(slots, mask=is_unmatched)
        )
    results = probes.select(["digest", "salts"]).append_column(
        "in_history", pc.is_valid(canonical_row_keys)
    )
    return results.append_column(
        "anchor", pc.coalesce(canonical_row_keys, probes["anchor"])
    )


def _with_anchor(doc_digests: DataFrame, index: DataFrame) -> DataFrame:
    """Add `in_history` (whether the digest is indexed) and `anchor` (its canonical row key)."""
    shards = index.agg(F.max("shards")).first()[0] or 1
    salted = with_salt(doc_digests, "row_key")
    probes = salted.groupBy("digest").agg(
        _canonical_row_agg()["row_key"].alias("anchor"),
        F.collect_set("salt").alias("salts"),
    )
    schema = build_schema(
        probes.select("digest", "salts").schema, in_history=BOOLEAN, anchor=STRING
    )
    by_shard = probes.withColumn("shard", _shard_id(shards)).groupBy("shard")
    anchors = by_shard.cogroup(index.groupBy("shard")).applyInArrow(
        _probe_shard, schema
    )
    anchors = anchors.withColumn("salt", F.explode("salts")).drop("salts")
    return materialize(salted.join(anchors, ["digest", "salt"]))


def _with_variant(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `variant` column to separate digest collisions.

    It is empty if the row's normalised text matches its anchor's, otherwise "=" plus that text.
    """
    candidates = df.where(F.col("row_key") != F.col("anchor"))
    pairs = candidates.select(
        "anchor", "salt", F.explode(F.array("row_key", "anchor")).alias("key")
    )
    key_lookup = Lookup(pairs.distinct(), ["key"])
    candidate_texts = key_lookup.join(texts.select(row_key().alias("key"), "text"))
    anchor_first = Window.partitionBy("anchor", "salt").orderBy(
        F.col("key") != F.col("anchor")
    )
    running_window = anchor_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    compared = candidate_texts.withColumn("text", _normalised_text()).withColumn(
        "differs", F.col("text") != F.first("text").over(running_window)
    )
    collisions = compared.where("differs").select(
        F.col("key").alias("row_key"), F.concat(F.lit("="), "text").alias("variant")
    )
    return (
        Lookup(collisions.distinct(), ["row_key"])
        .join(df, "left")
        .fillna({"variant": ""})
    )


def _resolve_duplicate_groups(df: DataFrame) -> DataFrame:
    grouped = with_group_aggregates(
        df,
        ["anchor", "variant"],
        "row_key",
        winner=_canonical_row_agg(),
        group_size=F.count("*"),
    )
    return grouped.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_key") == F.col("winner.row_key")).alias("kept"),
        F.lower(F.hex("digest")).alias("digest"),
        (F.col("in_history") & (F.col("variant") == "")).alias("in_history"),
        "row_key",
    )


def find_exact_duplicates(
    docs: DataFrame, is_history: Column, digest: DigestFn = sha256
) -> DataFrame:
    """Group exact duplicates in a corpus, indexing the rows where `is_history` is true.

    Each output row has `doc_id`, `keep_id`, `group_size`, `kept`, the hex `digest`, `in_history`
    (whether its text is indexed) and `row_key`. Canonical rows are chosen across the whole corpus,
    so a newer document can replace an older one, and only `in_history` depends on `is_history`.

    Null, empty and whitespace-only texts form one group. Null ids sort last in tiebreaks. Rows with
    the same id and text all count towards `group_size` and share one decision.
    """
    doc_digests = materialize(
        _compute_digests(docs, digest, is_history.alias("historical"))
    )
    anchored = _with_anchor(
        doc_digests, _build_index_from_digests(doc_digests.where("historical"))
    )
    return _resolve_duplicate_groups(_with_variant(anchored, docs))


def drop_exact_duplicates(docs: DataFrame, is_history: Column) -> DataFrame:
    """Keep exactly one row per `find_exact_duplicates` group, preserving all columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs, is_history))


def deduplicate_against_history(
    new_docs: DataFrame, history: DataFrame, index: DataFrame, digest: DigestFn = sha256
) -> DataFrame:
    """Return the rows to append to `history`: the canonical row of each unseen text in `new_docs`.

    `index` must be built from `history` with `build_index`. Historical digests are not recomputed,
    and `history` is Bloom-filtered to the referenced rows before any text is shuffled.
    """
    anchored = _with_anchor(materialize(_compute_digests(new_docs, digest)), index)
    history_keys = anchored.where("in_history").select("anchor")
    history_candidates = bloom_prefilter(
        history.select(doc_id(), "text"), row_key(), history_keys
    )
    texts = new_docs.select(doc_id(), "text").union(history_candidates)
    decisions = _resolve_duplicate_groups(_with_variant(anchored, texts))
    return select_kept_rows(
        new_docs, decisions.withColumn("kept", F.col("kept") & ~F.col("in_history"))
    )
