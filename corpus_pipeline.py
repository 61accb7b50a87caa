"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

    spark-submit corpus_pipeline.py DATA OUTPUT

Each stage consumes the previous stage's output and preserves its schema. Results are checkpointed
to Parquet, so losing an executor never recomputes an earlier stage. An empty corpus produces an
empty mix, and extra columns are passed through regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skytally.llm.decontamination import drop_contaminated
from skytally.llm.exact_dedup import drop_exact_duplicates
from skytally.llm.mixing import mix
from skytally.llm.plans import (
    is_in_lower_id_half,
    read_corpus_table,
    default_mix_config,
    read_trusted_ids,
)
from skytally.llm.quality import drop_low_quality
from skytally.llm.simhash import SimHashConfig, drop_near_duplicates
from skytally.session import build_session
from skytally.sources.scratch import new_workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-likelihood texts (relative to trusted text). Duplicates are kept."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and then the smallest ID."""
    return drop_exact_duplicates(docs, is_in_lower_id_half(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target word share."""
    return mix(docs, default_mix_config())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the materialized mix."""
    workspace = new_workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
