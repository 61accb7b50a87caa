from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = generate_text(900, 30)
CLEAN_DOCS = [(n, generate_text(n, 120), "xx", "abc"[n % 3]) for n in range(90)]
CLEAN_DOCS += [
    (None, generate_text(90, 120), None, None),
    (91, generate_text(91, 30_000), "xx", "a"),
]
CLEAN_DOCS += [(5, generate_text(92, 120), "xx", "a")]
# Documents each filtering stage must remove. The low-quality text is deliberately corrupted.
BAD_DOCS_BY_STAGE = {
    "quality": [
        (100, "### " * 99, "xx", "a"),
        (101, None, "xx", "a"),
        (None, "", "xx", "b"),
    ],
    "exact_dedup": [
        (102, CLEAN_DOCS[1][1].replace(" ", "\n"), "xx", "c"),
        CLEAN_DOCS[2],
        CLEAN_DOCS[90],
    ],
    "near_dedup": [
        (103, generate_text(91, 30_001), "xx", "b"),
        (104, CLEAN_DOCS[3][1].capitalize(), "xx", "a"),
    ],
    "decontamination": [(105, f"{generate_text(105, 60)} {PASSAGE}", "xx", "a")],
}


def write_tables(spark, data_dir, documents):
    tables = {
        "documents": table(spark, SCHEMA, documents),
        "labels": table(spark, "doc_id long, quality int", [(n, 1) for n in range(60)]),
        "benchmark": table(spark, "item_id long, text string", [(1, PASSAGE)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return tables["documents"].columns


@pytest.fixture
def workspace(tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda *_: str(tmp_path / "work")
    )
    return tmp_path / "work"


def test_each_stage_removes_expected_documents(spark, tmp_path, workspace, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    remaining = Counter(
        CLEAN_DOCS + [row for rows in BAD_DOCS_BY_STAGE.values() for row in rows]
    )
    columns = write_tables(spark, tmp_path, remaining.elements())
    mixed = corpus_pipeline.run(spark, str(tmp_path))

    for stage, bad_docs in BAD_DOCS_BY_STAGE.items():
        remaining -= Counter(bad_docs)
        stage_output = spark.read.parquet(str(workspace / stage))
        assert stage_output.columns == columns
        assert Counter(tuple(row[:4]) for row in stage_output.collect()) == remaining

    copies = Counter(tuple(row[:4]) for row in mixed.collect())
    assert mixed.columns == columns and set(copies) <= set(remaining)
    assert copies[CLEAN_DOCS[90]] == max(copies.values()) == 3
    # The null source supplies 360 of the 41,040 words; source c gets 1/8 of the rest by weight.
    assert 120 * sum(n for row, n in copies.items() if row[3] == "c") == pytest.approx(
        5085, abs=60
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path, workspace):
    columns = write_tables(spark, tmp_path, [])
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert (mixed.columns, mixed.count()) == (columns, 0)
