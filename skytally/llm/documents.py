"""Document keys and helpers for applying keep/drop decisions to a corpus.

All operators follow the same conventions:

- Null text is treated as an empty string.
- A report has one row per input row, and only the columns its operator documents. A filter
  preserves the input columns. In both cases, additional input columns may have any name.
- Ids may be null or duplicated. Rows are identified by `row_key`, the id combined with a hash of
  the text, so a decision about one text is never applied to another.
- When ties are broken by smallest id, nulls sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.lookups import Lookup

WHITE_SPACE = " \t\n\x0b\x0c\r"


def doc_id() -> Column:
    """Return `doc_id` cast to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, the format passed to Python workers."""
    return text_or_empty().cast("binary").alias("text")


def row_key() -> Column:
    """Return a non-null key shared only by rows with the same id and text."""
    return F.concat_ws(":", doc_id(), F.hex(F.xxhash64(text_or_empty()))).alias(
        "row_key"
    )


def id_sort_fields() -> list[Column]:
    """Return struct fields that sort rows by id, nulls last, with `row_key` as the tiebreaker."""
    return [
        F.col("doc_id").isNull().alias("nameless"),
        F.col("doc_id"),
        F.col("row_key"),
    ]


def exclude_rows(docs: DataFrame, rejected: DataFrame, *extra_keys: str) -> DataFrame:
    """Anti-join `docs` against `rejected` on `row_key` and any `extra_keys` columns."""
    rejected_keys = rejected.select(
        F.struct("row_key", *extra_keys).alias("key")
    ).distinct()
    keyed = _wrap_with_key(docs, F.struct(row_key(), *extra_keys))
    return Lookup(rejected_keys, ["key"]).join(keyed, "left_anti").select("row.*")


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return exactly one row of `docs` for each `row_key` marked `kept` in `decisions`.

    Among rows with the same id and text, keep the one whose JSON representation sorts first.
    """
    key_stats = decisions.groupBy(F.col("row_key").alias("key")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicate_keys = Lookup(
        key_stats.where(~F.col("kept") | (F.col("rows") > 1)), ["key"]
    )
    keyed = _wrap_with_key(docs, row_key())
    duplicates = Lookup(dropped_or_duplicate_keys.table.where("kept"), ["key"]).join(
        keyed, "left_semi"
    )
    deduplicated = duplicates.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return (
        dropped_or_duplicate_keys.join(keyed, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Pair each row with `key`, nesting the row in a struct to avoid column name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))
