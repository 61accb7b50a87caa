from collections import Counter

from pyspark.sql import functions as F

from skytally.llm.bloom import bloom_prefilter
from tests.llm.corpora import make_corpus


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    rows = [(n, f"text {n}") for n in range(5000)] + [
        (0, None),
        (0, "text 0"),
        (None, ""),
    ]
    docs = make_corpus(spark, rows).withColumn("hash", F.lit("mine"))
    filtered = bloom_prefilter(docs, F.col("doc_id"), spark.range(0, 1_000_000, 10))
    actual = Counter(tuple(row[:2]) for row in filtered.collect())
    expected = Counter(row for row in rows if row[0] is not None and row[0] % 10 == 0)
    assert expected <= actual and (actual - expected).total() < 20
    assert filtered.columns == docs.columns
    assert filtered.rdd.getNumPartitions() == docs.rdd.getNumPartitions()


def test_prefilter_returns_no_rows_for_empty_keys_or_input(spark):
    docs = make_corpus(spark, [(1, "one")])
    assert bloom_prefilter(docs, F.col("doc_id"), spark.range(0)).collect() == []
    assert (
        bloom_prefilter(docs.limit(0), F.col("doc_id"), spark.range(5)).collect() == []
    )
