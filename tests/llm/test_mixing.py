import random
from collections import Counter

import pytest

from skytally.llm.mixing import (
    MixConfig,
    fixed_weights,
    mix,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, source string"
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def plan(spark):
    """Return a mix plan for sources B, a, c, d and null (100, 12,000, 3,000, 0 and 900 words)."""
    rng = random.Random(1)
    sizes = [
        n
        for _ in range(400)
        for k in [rng.randrange(MAX_DOC_LENGTH)]
        for n in (k, MAX_DOC_LENGTH - k)
    ]
    texts = [("w\n" * size, "a") for size in sizes] + [("w " * 10, "B")] * 10
    texts += (
        [("w w " * 10, "c")] * 300
        + [("w\t" * 9, None)] * 100
        + [(None, "d"), ("", "d")]
    )
    docs = table(spark, SCHEMA, [(n, *row) for n, row in enumerate(texts)])
    return plan_mix(
        docs, MixConfig(round_robin_weights([5, 2, 1])), budgets=[0.1, 1, 5]
    ).collect()


def test_small_source_shortfall_is_redistributed_by_weight(plan):
    targets = {row.source: row.target for row in plan if row.budget == 1}
    assert targets == pytest.approx(
        {"B": 300, "a": 26000 / 3, "c": 13000 / 3, "d": 0, None: 2700}
    )


def test_each_source_is_within_half_a_document_of_its_target(plan):
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.budget, row.source, row.target] += row.taken
    assert all(
        abs(count - key[2]) <= MAX_DOC_LENGTH / 2 + 0.5
        for key, count in sampled_words.items()
    )


def test_copies_per_document_do_not_exceed_limit(plan):
    assert {row.copies for row in plan if row.budget == 5 and row.source != "d"} == {3}
    assert all(row.copies <= 3 and row.taken == row.copies * row.size for row in plan)


def test_copies_are_monotonic_in_budget(plan):
    copies = {(row.doc_id, row.budget): row.copies for row in plan}
    assert len(copies) == len(plan) == 3 * 1212
    assert all(copies[n, 0.1] <= copies[n, 1] <= copies[n, 5] for n in range(1212))


def test_mix_upsamples_rows_and_excludes_sources_without_weights(spark):
    text = "w " * 100_000
    rows = [
        (None, text, None),
        (1, text, "twice"),
        (1, text, "twice"),
        (2, text + text, "unnamed"),
    ]
    docs = table(spark, SCHEMA, rows)
    mixed = mix(docs, MixConfig(fixed_weights({None: 3, "twice": 2})))
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {None: 3, 1: 2}
