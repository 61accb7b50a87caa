import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.segmentation import find_best_split
from skytally.llm.url_filter import classify_urls
from tests.llm.corpora import table

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"
WORDS = "best casino bonus garden news city roads poker daily com org".split()
# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    ("http://WWW.Shop.NET/a?b=/c", "www.shop.net", "/a", "net/", "block"),
    (
        "https://x.example.net/en/1#top",
        "x.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
    ("http://Élan.org?next=http://a.net/", "Élan.org", "", None, "allow"),
    ("http://bestcasinobonus.com/", "bestcasinobonus.com", "/", None, "block"),
    ("http://pokerbonus.org/", "pokerbonus.org", "/", None, "block"),
    ("http://bestbonus.com/", "bestbonus.com", "/", None, "block"),
    ("http://cityroads.com/", "cityroads.com", "/", None, "allow"),
    (
        f"http://news.com/{'x' * 100_000}",
        "news.com",
        f"/{'x' * 100_000}",
        None,
        "allow",
    ),
    ("no scheme.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def word_counts(spark):
    return table(
        spark, "word string, uses long", [*((word, 50) for word in WORDS), (None, 1)]
    )


@settings(deadline=None, database=None)
@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 99)),
)
def test_viterbi_finds_minimum_cost_split(name, counts):
    total = sum(counts.values())

    def cost(words):
        return -sum(math.log(counts.get(w, 10 ** -len(w)) / (total + 2)) for w in words)

    spans = combinations(range(len(name) + 1), 2)
    known_spans = [(a, b, counts[name[a:b]]) for a, b in spans if name[a:b] in counts]
    best_split = find_best_split(name, known_spans, total)
    all_cuts = (
        cuts for n in range(len(name)) for cuts in combinations(range(1, len(name)), n)
    )
    splits = ([name[a:b] for a, b in pairwise([0, *cuts, None])] for cuts in all_cuts)
    assert "".join(best_split) == name
    assert cost(best_split) == pytest.approx(min(map(cost, splits)))


def test_applies_rules_then_falls_back_to_seed_trained_classifier(spark, word_counts):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        (None, "/", "block"),
    ]
    rules += [("tie.org", "/", "allow"), ("tie.org", "/", "block")]
    hosts = "gardennews.com", "citydaily.org"
    benign_pages = [(None, f"http://{host}/{n}") for host in hosts for n in range(9)]
    pages = table(
        spark,
        PAGE_SCHEMA,
        [*((n, case[0]) for n, case in enumerate(CASES)), *benign_pages * 2],
    )
    classified = classify_urls(
        pages, table(spark, RULE_SCHEMA, rules), word_counts
    ).collect()
    case_results = sorted(
        tuple(row[:5]) for row in classified if row.page_id is not None
    )
    assert case_results == [(n, *case[1:]) for n, case in enumerate(CASES)]
    assert [row.verdict for row in classified if row.page_id is None] == ["allow"] * 36


def test_classifier_generalizes_from_labelled_examples_to_unseen_hosts(
    spark, word_counts
):
    examples = [
        ("http://bestgarden.com", True),
        ("http://citynews.com", False),
        (None, None),
    ]
    examples = table(spark, "url string, blocked boolean", examples)
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(1, "http://dailygarden.org"), (2, "http://casino.com/news")],
    )
    classified = classify_urls(
        pages, table(spark, RULE_SCHEMA, []), word_counts, examples
    ).collect()
    assert {
        row.page_id: (row.verdict, row.block_probability) for row in classified
    } == {
        1: ("block", pytest.approx(2 / 3)),
        2: ("allow", pytest.approx(1 / 3)),
    }


def test_empty_input_returns_no_rows(spark, word_counts):
    assert (
        classify_urls(
            table(spark, PAGE_SCHEMA, []), table(spark, RULE_SCHEMA, []), word_counts
        ).collect()
        == []
    )
