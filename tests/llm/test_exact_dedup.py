import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm import exact_dedup
from skytally.llm.exact_dedup import (
    build_index,
    deduplicate_against_history,
    find_exact_duplicates,
    sha256,
)
from skytally.llm.perfect_hash import build_levels, lookup_slots
from tests.llm.corpora import make_corpus, generate_text

LONG_TEXT = generate_text(1, 200_000)
ROWS = [(1, "a b"), (2, "ab"), (103, " a\tb\n"), (4, "A b"), (5, "x y"), (106, "x\ny")]
ROWS += [
    (7, None),
    (108, ""),
    (9, " \x0b\x0c\r"),
    (110, "new"),
    (111, "n ew"),
    (12, "a b"),
]
ROWS += [
    (13, LONG_TEXT),
    (114, LONG_TEXT + " "),
    (115, LONG_TEXT + "!"),
    (None, "x y"),
    (None, "lone"),
]
ROWS += [(16, "twice"), (16, "twice"), (16, "other text")]
ROWS += [(n, f"text {n % 40}") for n in range(20, 100)] + [
    (n, "hot") for n in range(200, 300)
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    expected = Counter()
    for members in groups.values():
        canonical = min(members, key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        expected.update(
            (row[0], canonical[0], len(members), row == canonical) for row in members
        )
    return expected


def first_letter_only(text):
    return sha256(F.substring(text, 1, 1))


@pytest.mark.parametrize("count", [1, 2, 5000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 4), dtype=np.uint64
    )
    keys[:, :3] = keys[0, :3]
    levels = build_levels(keys)
    assert sorted(lookup_slots(keys, levels)) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 4 * count + 256


def test_duplicate_groups_and_canonical_rows_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 4)
    actual = find_exact_duplicates(
        make_corpus(spark, ROWS), F.col("doc_id") < 100
    ).collect()
    assert Counter(tuple(row[:4]) for row in actual) == brute_force_dedup(ROWS)
    rows_by_id = {row.doc_id: row for row in actual}
    assert rows_by_id[103].digest == hashlib.sha256(b"ab").hexdigest()
    assert [rows_by_id[n].in_history for n in (1, 103, 110, 200)] == [
        True,
        True,
        False,
        False,
    ]


def test_hash_collisions_are_resolved_by_byte_comparison(spark):
    actual = find_exact_duplicates(
        make_corpus(spark, ROWS), F.col("doc_id") < 100, first_letter_only
    ).collect()
    assert Counter(tuple(row[:4]) for row in actual) == brute_force_dedup(ROWS)


def test_dedup_against_stored_index_keeps_only_new_texts(spark, tmp_path):
    history = make_corpus(spark, [(1, "old news"), (2, "older news")])
    build_index(history).write.parquet(str(tmp_path / "index"))
    rows = [
        (1, "old news"),
        (3, "old  news"),
        (4, "fresh"),
        (5, "fre sh"),
        (5, "fre sh"),
    ]
    incoming = make_corpus(spark, rows)
    deduped = deduplicate_against_history(
        incoming, history, spark.read.parquet(str(tmp_path / "index"))
    )
    assert deduped.columns == incoming.columns
    assert [(row.doc_id, row.kept) for row in deduped.collect()] == [(5, "mine")]


def test_dedup_against_history_compares_bytes_on_hash_collision(spark):
    history = make_corpus(
        spark, [(1, "old news"), (None, "nameless"), (2, "unrelated")]
    )
    incoming = make_corpus(
        spark, [(3, "old  news"), (4, "other news"), (5, "name less"), (6, "new")]
    )
    index = build_index(history, first_letter_only)
    deduped = deduplicate_against_history(incoming, history, index, first_letter_only)
    assert sorted(row.doc_id for row in deduped.collect()) == [4, 6]
