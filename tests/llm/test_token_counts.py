import numpy as np
import pytest

from skytally.llm.token_counts import TokenFormat, count_tokens, read_token_files
from tests.llm.corpora import table

# The separator's two bytes also occur across the boundary of the tokens 0x0100 and 0x0001.
SEPARATOR = 0x0101
LENGTHS = {
    "many.bin": [3, 0, 0, 7, 40, 1, 6, 8, 5],
    "a b%20é.bin": [5000, 2],
    "empty.bin": [],
}


def write_files(directory, dtype):
    for name, lengths in LENGTHS.items():
        token_ids = [
            t for n in lengths for t in [*([0x0100, 0x0001] * n)[:n], SEPARATOR]
        ]
        (directory / name).write_bytes(np.array(token_ids, dtype).tobytes())
    (directory / "cut.bin").write_bytes(
        np.array([9, SEPARATOR, *[9] * 20], dtype).tobytes() + b"\1"
    )


def expected_documents():
    for name, lengths in LENGTHS.items():
        for doc_index, length in enumerate(lengths):
            yield name[0], doc_index, sum(lengths[:doc_index]) + doc_index, length, True
    yield from [("c", 0, 0, 1, True), ("c", 1, 2, 20, False)]


@pytest.mark.parametrize("token_bytes, block, ranged", [(2, 4, True), (4, 7, False)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block, ranged
):
    token_format = TokenFormat(SEPARATOR, token_bytes)
    write_files(tmp_path, token_format.dtype)
    files = read_token_files(spark, str(tmp_path))
    counts = count_tokens(files.union(files), token_format, block, ranged).collect()
    actual = [(row.path.rsplit("/")[-1][0], *row[1:]) for row in counts]
    assert sorted(actual) == sorted(expected_documents())


def test_listing_without_valid_files_returns_no_documents(spark):
    files = table(
        spark, "path string, length long", [(None, 8), ("file:/nowhere", None)]
    )
    assert count_tokens(files, TokenFormat(SEPARATOR)).collect() == []


def test_rejects_separator_exceeding_token_width():
    with pytest.raises(ValueError):
        TokenFormat(separator=70_000, token_bytes=2)
