"""Predefined pipelines that run the corpus operators on a data directory.

The directory holds Parquet tables named `<table>.parquet`: `documents` (doc_id, text, lang, source),
`labels` (doc_id, quality), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.decontamination import find_contamination
from skytally.llm.exact_dedup import find_exact_duplicates
from skytally.llm.html_text import extract_main_text
from skytally.llm.language_id import identify_languages, fit_language_profiles
from skytally.llm.mixing import MixConfig, plan_mix, round_robin_weights
from skytally.llm.quality import score_quality
from skytally.llm.secret_scan import GENERIC_RULES, scan_secrets
from skytally.llm.simhash import find_near_duplicates
from skytally.llm.url_filter import ALLOW, BLOCK, classify_urls, count_page_words
from skytally.sources.tables import table_path

# Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label rows of the high-quality documents."""
    return read_corpus_table(spark, data_dir, "labels").where(F.col("quality") == 1)


def is_in_lower_id_half(docs: DataFrame) -> Column:
    """Flag rows in the lower half of the id range, a proxy for history in an undated corpus."""
    midpoint = docs.agg(F.min("doc_id") / 2 + F.max("doc_id") / 2).first()[0]
    return F.col("doc_id") <= F.lit(midpoint)


def default_mix_config() -> MixConfig:
    """Return a config that weights sources by `SOURCE_WEIGHTS`, capped at three epochs each."""
    return MixConfig(round_robin_weights(SOURCE_WEIGHTS), max_epochs=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with names and numbers changed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, default_mix_config()).drop("budget")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the generic kinds, plus all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.withColumn("fingerprint", fingerprint_hex).drop("row_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the words it contains."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rules)).toDF("host", "path", "verdict")
    return classify_urls(pages, rules, count_page_words(pages))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is retained."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_exact_duplicates(docs, is_in_lower_id_half(docs))
    return groups.withColumnRenamed("digest", "text_sha256").drop(
        "in_history", "row_key"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus when fitting profiles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    predictions = identify_languages(docs, fit_language_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on the trusted documents, and flag the rows to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, read_trusted_ids(spark, data_dir)).drop("row_key")
