import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.bloom import build_bloom_filter
from skytally.llm.decontamination import find_contamination
from skytally.llm.templates import NAME, NUMBER, UNIT, Canonicaliser
from tests.llm.corpora import make_corpus, generate_text, table

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} drives {x} {u} to the market and buys {y} {thing} there. On the way home {b} asks {c} for "
    "half of them. How much is left for {d} in the end?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    a="Tom", x=60, u="km", y=12, thing="apples", b="Mary", c="Tom", d="Tom"
)
OTHER_VALUES = {
    "x": "4.5",
    "u": "miles",
    "y": "twenty-two",
    "thing": "pears",
    "b": "Omar",
}
SHORT_ITEM = "name the deepest lake on earth"
PASSAGE = generate_text(1, 40)
BENCHMARK = [
    (7, BENCHMARK_ITEM),
    (7, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (2, SHORT_ITEM),
    (3, PASSAGE),
    (4, None),
    (5, ""),
]
BENCHMARK += [
    (None, "yes"),
    (6, "10; 20; 30; 40; 50; 60; 70; 80; 90; 11; 12; 13; 14; 15"),
]

TEXTS = {
    "verbatim": f"{generate_text(2, 30)} é {BENCHMARK_ITEM} {generate_text(3, 30)}",
    "shouted": BENCHMARK_ITEM.upper().replace(" ", "\n "),
    "new values": QUESTION_TEMPLATE.format(
        a="Ana Lima", c="Ana", d="Ana", **OTHER_VALUES
    ),
    "inconsistent": QUESTION_TEMPLATE.format(
        a="Ana", c="Carl", d="Dave", **OTHER_VALUES
    ),
    "short item": f"Please {SHORT_ITEM}, children.",
    "long excerpt": " ".join(PASSAGE.split()[10:23]),
    "short excerpt": " ".join(PASSAGE.split()[10:22]),
    "first half": " ".join(SHORT_ITEM.split()[:3]),
    "second half": " ".join(SHORT_ITEM.split()[3:]),
    "edited": " ".join(
        [*PASSAGE.split()[:20], "an", "insertion", *PASSAGE.split()[21:]]
    ),
    "other numbers": "1; 2; 3; 4; 5; 6; 7; 8; 9; 21; 22; 23; 24; 25",
    "very long": f"{generate_text(4, 200_000)} {PASSAGE}",
    "clean": generate_text(5, 300),
    "empty": "",
    "null": None,
}
EDGE_CASE_ROWS = [
    (None, BENCHMARK_ITEM),
    (None, "harmless"),
    (99, BENCHMARK_ITEM),
    (99, BENCHMARK_ITEM),
    (99, "harmless"),
]


@pytest.fixture(scope="module")
def report(spark):
    docs = make_corpus(spark, [*enumerate(TEXTS.values()), *EDGE_CASE_ROWS])
    return find_contamination(
        docs, table(spark, "item_id long, text string", BENCHMARK)
    ).collect()


@pytest.fixture(scope="module")
def found(report):
    rows_by_id = {row.doc_id: row for row in report}
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(TEXTS)}


def test_flags_only_contaminated_documents(found):
    expected = (
        "verbatim, shouted, new values, short item, long excerpt, edited, very long"
    )
    assert [name for name, row in found.items() if row.contaminated] == expected.split(
        ", "
    )


def test_verbatim_match_reports_span_and_breaks_ties_by_lowest_item_id(found):
    row = found["verbatim"]
    assert (row["items"], row.item_id, row.coverage, row.changed_slots) == (
        2,
        7,
        1.0,
        0,
    )
    assert TEXTS["verbatim"][row.span_start : row.span_end] == BENCHMARK_ITEM.rstrip(
        "?"
    )


def test_question_with_substituted_values_has_full_coverage(found):
    assert (found["new values"].coverage, found["new values"].changed_slots) == (1.0, 8)


def test_sums_matched_tokens_on_both_sides_of_edit(found):
    assert found["edited"].matched_tokens == 39


def test_rows_with_null_or_duplicate_ids_are_checked_independently(report):
    assert sorted(row.contaminated for row in report if row.doc_id is None) == [
        False,
        True,
    ]
    assert sorted(row.contaminated for row in report if row.doc_id == 99) == [
        False,
        True,
        True,
    ]


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    # These questions are synthetic test data.
    items = [
        (1, "Tom has 3 apples, 4 pears and 5 plums. How many fruits?"),
        (2, "Tom drives 60 km in two hours"),
        (3, "Tom mixes 2 cups, 3 grams, 4 liters, 5 pints with 6 ounces"),
    ]
    expected = {
        "so: Ana has 7 figs, 8 limes and 9 dates. How many fruits?": 1,
        "so: Maria drives 4.5 miles in 20 minutes, they say": 2,
        "Ana mixes 7 kg, 8 mg, 9 ml, 10 tons with 11 pounds": 3,
        "Ana eats 7 figs, 8 limes and 9 dates. How many fruits?": None,
        "Ana has 7 figs, 7 figs and 7 figs. How many fruits?": None,
        "Maria walks 4.5 miles in 20 minutes": None,
        "Ana mixes 7 kg, 8 mg, 9 ml, 10 tons with care": None,
    }
    benchmark = table(spark, "item_id long, text string", items)
    rows = sorted(
        find_contamination(make_corpus(spark, enumerate(expected)), benchmark).collect()
    )
    assert [row.item_id for row in rows] == list(expected.values())
    assert {row.coverage for row in rows if row.contaminated} == {1.0}


def test_empty_benchmark_flags_no_documents(spark):
    empty_benchmark = table(spark, "item_id long, text string", [])
    assert (
        not find_contamination(
            make_corpus(spark, [(1, BENCHMARK_ITEM)]), empty_benchmark
        )
        .first()
        .contaminated
    )


def test_placeholders_are_typed():
    text = "If Zoë pays $1,200.50 for three chairs in 2 days, what remains?"
    _, tokens = Canonicaliser().readings([text])
    labels = {NAME: "NAME", NUMBER: "NUMBER", UNIT: "UNIT"}
    spans = zip(tokens.kinds, tokens.starts, tokens.ends)
    template = " ".join(labels.get(kind, text[start:end]) for kind, start, end in spans)
    assert (
        template
        == "If NAME pays UNIT NUMBER for NUMBER UNIT in NUMBER UNIT what remains"
    )


def test_bloom_filter_respects_max_bytes_and_has_no_false_negatives(spark):
    df = spark.range(2000).select(F.xxhash64("id").alias("hash"))
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    bloom_filter = build_bloom_filter(df.limit(1000), "hash", max_bytes=2048)
    candidates = bloom_filter.candidates(hashes)
    assert bloom_filter.words.nbytes == 2048
    assert set(range(1000)) <= set(candidates) and len(candidates) < 1050
