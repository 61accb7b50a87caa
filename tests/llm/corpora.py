"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row key row_key salt kept size ticket origin digest length anchor node component tokens bucket
    perplexity windows spans score weight host path rule verdict name place
""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`, adding each conflicting column not already in `schema`."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in struct.names
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("mine"))).coalesce(3)


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id long, text string", rows)


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ri so lu ma ke di"
) -> str:
    """Generate sentences of synthetic words, of which a few are frequent and most are rare."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()

    def generate_word() -> str:
        return "".join(rng.choices(syllable_pool, k=rng.choice([1, 1, 2, 2, 3])))

    return " ".join(
        generate_word() + ("." if n % 9 == 8 else "") for n in range(num_words)
    )
