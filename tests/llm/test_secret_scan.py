import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.secret_scan import (
    DEFAULT_RULES,
    index_corpus,
    scan_index,
    scan_secrets,
)
from skytally.llm.trigram_index import (
    MATCH_ALL,
    build_postings,
    candidates,
    build_trigram_query,
)
from tests.llm.corpora import make_corpus, generate_text

# All credentials in this file are fake test values.
HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
LONG_TEXT = generate_text(1, 200_000)
CASES = [
    (1, f'é😀 Token = "{HEX_SECRET}"', [("assign", 3, 44), ("hex", 12, 44)]),
    (2, f"{ACCESS_KEY} {ACCESS_KEY[:-1]} {HEX_SECRET[:23]}", [("access", 0, 20)]),
    (
        3,
        "token=token: swallowed, API_KEY:'sixsix' paſſword=notascii",
        [("assign", 24, 39)],
    ),
    (
        4,
        f"ghp_{'X' * 36} ftp://me:made-up@host",
        [("github", 0, 40), ("url_password", 50, 57)],
    ),
    (
        5,
        f"{LONG_TEXT} {HEX_SECRET}",
        [("hex", len(LONG_TEXT) + 1, len(LONG_TEXT) + 33)],
    ),
    (6, None, []),
    (7, "", []),
    (None, HEX_SECRET, [("hex", 0, 32)]),
    (None, HEX_SECRET, [("hex", 0, 32)]),
    *((n, "a secret garden", []) for n in range(100, 1100)),
]

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "ab", "Bca", "é", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?i:cAb)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


def collect_findings(report):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in report.collect()
    )


def find_candidate_ids(pattern, texts):
    postings = build_postings([text.encode() for text in texts])
    return candidates(build_trigram_query(pattern), postings, len(texts)).tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(
    PATTERNS,
    st.lists(st.lists(st.sampled_from(["a", "ab", "Bca", "é", "CaB"])), min_size=1),
)
def test_trigram_index_has_no_false_negatives(pattern, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    for text, is_candidate in zip(texts, find_candidate_ids(pattern, texts)):
        assert is_candidate or not re.search(pattern, text, re.ASCII)


def test_trigram_index_prunes_texts_missing_required_trigrams():
    texts = ["an apikey", "API_KEY", "api key", "secre", "t", "no secret", ""]
    assert find_candidate_ids("(?i)api_?key|secret", texts) == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        r.kind for r in DEFAULT_RULES if build_trigram_query(r.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize("stored", [False, True])
def test_reports_spans_as_code_point_offsets(spark, tmp_path, stored):
    docs = make_corpus(spark, [case[:2] for case in CASES])
    if stored:
        index_corpus(docs).write.parquet(str(tmp_path / "index"))
        report = scan_index(spark.read.parquet(str(tmp_path / "index")))
    else:
        report = scan_secrets(docs)
    assert collect_findings(report) == Counter(
        (doc_id, tuple(spans)) for doc_id, _, spans in CASES
    )


def test_empty_corpus_has_no_findings(spark):
    assert scan_secrets(make_corpus(spark, [])).collect() == []
