"""NumPy helpers for vectorized, character-level processing of a corpus.

Tasks process rows in small chunks, so memory usage scales with the chunk size or the longest
single text rather than the partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 12

# An odd multiplier for polynomial hashes modulo 2**64: the golden ratio's leading bits.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of up to `max_rows` rows and `max_bytes` of `text`, or one oversized row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            rows_in_budget = (
                np.searchsorted(end_offsets, start_offset + max_bytes, side="right")
                - start
            )
            num_rows = int(np.clip(rows_in_budget, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def decode_texts(chunk: pa.RecordBatch) -> list[str]:
    """Decode a chunk's texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in chunk["text"].to_pylist()]


class TextBuffer(NamedTuple):
    """Texts concatenated into one `units` array, with a newline before each and after the last.

    `bounds` holds the offsets of these separators.
    """

    units: np.ndarray
    bounds: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text at each position. `positions` must be in ascending order."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)


def _separator_offsets(texts: Sequence[str | bytes]) -> np.ndarray:
    return np.cumsum([0, *(len(text) + 1 for text in texts)])


def concat_bytes(texts: Sequence[bytes]) -> TextBuffer:
    """Concatenate texts into a buffer of bytes."""
    return TextBuffer(
        np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8),
        _separator_offsets(texts),
    )


def concat_code_points(texts: Sequence[str]) -> TextBuffer:
    """Concatenate texts into a buffer of Unicode code points."""
    utf32_bytes = "\n".join(["", *texts, ""]).encode("utf-32-le")
    return TextBuffer(
        np.frombuffer(utf32_bytes, "<u4").astype(np.intp), _separator_offsets(texts)
    )


def map_code_points(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling `func` once per distinct character."""
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup_table = np.zeros(unique_codes[-1] + 1, dtype)
    lookup_table[unique_codes] = [func(chr(code)) for code in unique_codes]
    return lookup_table[codes]


def lower_case(character: str) -> int:
    """Return the first code point of a character's lowercase form."""
    return ord(character.lower()[0])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `units[start:end]`. Requires unsigned units and `start` > 0."""
    powers = np.full(len(units), HASH_BASE).cumprod()
    prefix_sums = (powers * units).cumsum()
    # Scale by the modular inverse of the power at each span's start so hashes ignore position.
    inverse_powers = powers[len(units) - 1 - starts] * np.uint64(
        pow(int(HASH_BASE), -len(units), 2**64)
    )
    return mix64(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers
        + (ends - starts).astype("u8")
    )


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key across one or more (keys, counts) pairs. The result is sorted by key."""
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Binary-search sorted `keys` and return each query key's value, or `default` if missing."""
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
