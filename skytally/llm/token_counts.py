"""Per-document token counts for flat, unindexed token files.

Each file is a sequence of little-endian token ids with a separator after each document. Files are
split into blocks that are scanned for separators in parallel. A document can span many blocks, so
a prefix scan over one summary row per block gives each block the number of preceding documents and
the end offset of the last one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.sources.scratch import materialize, materialize_with_metric

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_TASK = 16
_SCANNED_BLOCK_SCHEMA = "path string, tokens long, first long, ends array<long>"


@dataclass(frozen=True)
class TokenFormat:
    """A token file's document separator id and its number of bytes per token id."""

    separator: int
    token_bytes: int = 2

    def __post_init__(self):
        if (
            self.token_bytes not in (1, 2, 4)
            or not 0 <= self.separator < 256**self.token_bytes
        ):
            raise ValueError(
                "an id takes 1, 2 or 4 bytes, and the separator must fit them"
            )

    @property
    def dtype(self) -> str:
        """The NumPy dtype of a token id."""
        return f"<u{self.token_bytes}"


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the files in a directory or glob as `path`, `length` and lazily read `content`."""
    return spark.read.format("binaryFile").load(path)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a path listed by Spark to a PyArrow filesystem and the path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def count_tokens(
    files: DataFrame,
    form: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
    range_reads: bool = True,
) -> DataFrame:
    """Count the tokens per document in `files`, which has a full `path` and a `length` in bytes.

    Each output row has the file's `path`, the zero-based `document` index within the file, the
    `first_token` offset, `n_tokens` excluding the separator, and whether it is `terminated` by one.

    Tasks read their own byte ranges through PyArrow, so files can be any size. For storage that
    only Spark can read, disable `range_reads`: blocks then come from `content`, which Spark limits
    to 2 GB per file.

    Consecutive separators delimit an empty document. Tokens after the last separator form an
    unterminated document, and a trailing partial token is ignored. Empty files and rows with a
    null path or length are skipped, and a file listed twice is counted once.
    """
    tokens = F.floor(F.col("length") / form.token_bytes).alias("tokens")
    valid_files = files.where(
        F.col("path").isNotNull() & (F.col("length") >= form.token_bytes)
    )
    if range_reads:
        blocks = _distribute_blocks(
            valid_files.select("path", tokens).distinct(), block_tokens
        )
        scanned = blocks.mapInArrow(
            partial(_scan_ranges, form, block_tokens), _SCANNED_BLOCK_SCHEMA
        )
    else:
        contents = valid_files.select("path", tokens, "content")
        scanned = contents.mapInArrow(
            partial(_scan_contents, form, block_tokens), _SCANNED_BLOCK_SCHEMA
        )
        scanned = scanned.dropDuplicates(["path", "first"])
    return _assemble_documents(materialize(scanned))


def _distribute_blocks(files: DataFrame, block_tokens: int) -> DataFrame:
    """Return each block's `first` token offset, evenly partitioned regardless of file sizes."""
    files, num_blocks = materialize_with_metric(
        files, F.sum(F.ceil(F.col("tokens") / block_tokens))
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_blocks / _BLOCKS_PER_TASK))
    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens))
    return files.withColumn("first", F.explode(starts)).repartition(
        num_partitions, "path", "first"
    )


def _scan_ranges(
    form: TokenFormat, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        filesystem, file_path = resolve_filesystem(block["path"])
        num_bytes = (
            min(block_tokens, block["tokens"] - block["first"]) * form.token_bytes
        )
        with filesystem.open_input_file(file_path) as file:
            content = file.read_at(num_bytes, block["first"] * form.token_bytes)
        if len(content) < num_bytes:
            raise OSError(f"{block['path']} is shorter than it was when it was listed")
        yield _scan_block(np.frombuffer(content, form.dtype), form.separator, **block)


def _scan_contents(
    form: TokenFormat, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, tokens, content in (
        file for batch in batches for file in zip(*batch.columns)
    ):
        ids = np.frombuffer(content.as_buffer(), form.dtype, tokens.as_py())
        for start in range(0, len(ids), block_tokens):
            block = ids[start : start + block_tokens]
            yield _scan_block(block, form.separator, path.as_py(), len(ids), start)


def _scan_block(
    ids: np.ndarray, separator: int, path: str, tokens: int, first: int
) -> pa.RecordBatch:
    """Find the document `ends` in this block, as token offsets from the start of the file."""
    ends = first + np.flatnonzero(ids == separator)
    if first + len(ids) == tokens and ids[-1] != separator:
        ends = np.append(ends, tokens)
    return pa.record_batch(
        {"path": [path], "tokens": [tokens], "first": [first], "ends": [ends]}
    )


def _assemble_documents(scanned: DataFrame) -> DataFrame:
    """Convert per-block end offsets to document rows using a prefix scan over the blocks."""
    summaries = scanned.select(
        "path",
        "first",
        F.size("ends").alias("count"),
        F.array_max("ends").alias("last"),
    )
    window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = summaries.select(
        "path",
        "first",
        F.coalesce(F.sum("count").over(window), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(window), F.lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    spans = F.posexplode(
        F.arrays_zip(previous_ends.alias("after"), F.col("ends").alias("end"))
    )
    documents = scanned.join(prefix_stats, ["path", "first"]).select(
        "path", "tokens", "documents_before", spans.alias("place", "extent")
    )
    return documents.select(
        "path",
        (F.col("documents_before") + F.col("place")).alias("document"),
        (F.col("extent.after") + 1).alias("first_token"),
        (F.col("extent.end") - F.col("extent.after") - 1).alias("n_tokens"),
        (F.col("extent.end") < F.col("tokens")).alias("terminated"),
    )
