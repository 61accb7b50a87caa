"""Word segmentation of names such as "cheapflights" with a unigram model and the Viterbi algorithm.

The model is a word count table of any size. Each name's substrings are joined against it, so the
table never needs to be broadcast or truncated.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.scratch import materialize_with_metric

# A DNS label has at most 63 characters. Longer letter runs are split into chunks of that length.
MAX_NAME_LENGTH = 63
MAX_WORD_LENGTH = 20

# An out-of-vocabulary word costs the same as a word seen once, plus this penalty per letter.
_UNKNOWN_LETTER_COST = math.log(10)


def extract_letter_runs(text: Column) -> Column:
    """Extract the lower-cased runs of letters from a text column."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{1,{MAX_NAME_LENGTH}}}"), 0
    )


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return each `word` in a text column with its occurrence count, `uses`."""
    words = df.select(F.explode(extract_letter_runs(text)).alias("word"))
    valid_words = words.where(F.length("word") <= MAX_WORD_LENGTH)
    return valid_words.groupBy("word").agg(F.count("*").alias("uses"))


def find_best_split(
    name: str, matches: Iterable[tuple[int, int, int]], total: int
) -> list[str]:
    """Return the most likely split of `name`, given its vocabulary matches (start, end, count)."""
    word_cost = math.log(total + 2)
    edges_by_end = defaultdict(list)
    for start, end, count in matches:
        edges_by_end[end].append((start, word_cost - math.log(count)))
    # Each entry is (cost, start of the last word); ties go to the longer last word.
    best = [(0.0, 0)]
    best_unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + word_cost, end - 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        best.append(
            min(
                [
                    best_unknown,
                    *((best[i][0] + cost, i) for i, cost in edges_by_end[end]),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words` using `word_counts` (`word`, `uses`).

    Consecutive letters not covered by a known word form a single word, so with no counts a name
    is left unsplit. Counts of the same word are summed; null words and counts below 1 are ignored.
    """
    valid_counts = word_counts.where(F.col("word").isNotNull() & (F.col("uses") >= 1))
    counts = valid_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    counts, total = materialize_with_metric(counts, F.sum("uses"))

    length = F.length("name")
    starts = F.explode(F.sequence(F.lit(0), length - 1))
    ends = F.sequence(
        F.col("start") + 1, F.least(F.col("start") + MAX_WORD_LENGTH, length)
    )
    substrings = (
        names.select("name")
        .where(length > 0)
        .distinct()
        .withColumn("start", starts)
        .withColumn("end", F.explode(ends))
        .withColumn(
            "word",
            F.substring("name", F.col("start") + 1, F.col("end") - F.col("start")),
        )
    )
    edge = F.when(F.col("uses").isNotNull(), F.array("start", "end", "uses"))
    lattices = (
        substrings.join(counts, "word", "left")
        .groupBy("name")
        .agg(F.collect_list(edge))
    )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            words = [find_best_split(name, matches, total) for name, matches in rows]
            yield pa.record_batch(
                {"name": batch[0], "words": pa.array(words, pa.list_(pa.utf8()))}
            )

    return lattices.mapInArrow(segment_partition, "name string, words array<string>")
