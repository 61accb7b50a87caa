import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.arrays import iter_chunks, concat_bytes, hash_spans
from skytally.llm.packing import pack_numbers, unpack_numbers


def test_chunking_preserves_rows_and_isolates_oversized_text():
    texts = [b"ab", b"", b"c" * 50, b"de", b"f", b"g", b"h"]
    chunks = iter_chunks([pa.record_batch({"text": texts})], max_bytes=10, max_rows=3)
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        [b"ab", b""],
        [b"c" * 50],
        [b"de", b"f", b"g"],
        [b"h"],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=4), min_size=1))
def test_span_hash_depends_only_on_content(words):
    def hash_texts(texts):
        buffer, offsets = concat_bytes(texts)
        return hash_spans(buffer, offsets[:-1] + 1, offsets[1:]).tolist()

    assert hash_texts(words) == [hash_texts([word])[0] for word in words]
    assert len(set(hash_texts(words))) == len(set(words))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_numbers_round_trips(numbers):
    assert unpack_numbers(pack_numbers(np.uint64(numbers))).tolist() == numbers


def test_packing_short_array_has_low_overhead():
    assert len(pack_numbers(np.uint64([2**64 - 1]))) < 100
