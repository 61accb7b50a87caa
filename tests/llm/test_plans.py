"""Check the predefined plans on the sample tables against SQL or plain Python references."""

import hashlib
import html
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from skytally.llm import plans
from skytally.llm.plans_sql import EXACT_COPY_GROUPS

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
# Maps each generic secret kind to (regex, capture group, minimum length of that group).
GENERIC_SECRETS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(medium_tables):
    return read_column_by_id(medium_tables, "documents", "text")


def test_exact_copy_groups_match_reference_sql(spark, medium_tables):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'")
    actual = plans.exact_copy_groups(spark, medium_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(conn.sql(EXACT_COPY_GROUPS).fetchall())


def test_secret_findings_match_full_scan(spark, medium_tables, texts):
    actual = plans.secret_findings(spark, medium_tables).collect()
    assert len(actual) == len(texts) and any(row.n_assign for row in actual)
    for row in actual:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in GENERIC_SECRETS.items()
            for match in re.finditer(pattern, texts[row.doc_id], re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialised = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda s: s[1])
        )
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    text = f"é token=short passwd: '{'ab' * 12}'"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = plans.secret_findings(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.spans == "assign:14:47,hex:23:47"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_page_texts_match_article_content(spark, medium_tables):
    expected = {}
    for page_id, page in read_column_by_id(medium_tables, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        expected[page_id] = "\n".join(filter(None, blocks))
    actual = plans.page_texts(spark, medium_tables).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_language_id_is_accurate_on_held_out_documents(spark, medium_tables):
    langs = read_column_by_id(medium_tables, "documents", "lang")
    held_out = (
        plans.document_languages(spark, medium_tables).where("held_out").collect()
    )
    assert len(held_out) > len(langs) / 4
    assert sum(row.lang_pred == langs[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )


def test_quality_scores_agree_with_labels(spark, medium_tables):
    kept = {
        row.doc_id: row.kept
        for row in plans.quality_scores(spark, medium_tables).collect()
    }
    labels = read_column_by_id(medium_tables, "labels", "quality")
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        correct = [
            kept[doc_id] == quality
            for doc_id, label in labels.items()
            if label == quality
        ]
        assert sum(correct) >= min_recall * len(correct)
