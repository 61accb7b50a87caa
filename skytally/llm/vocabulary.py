"""Language model vocabulary: a token per word seen at least twice, and shape tokens for the rest.

Text is tokenized on whitespace. Case and punctuation are preserved because they distinguish prose
from low-quality text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    TextBuffer,
    iter_chunks,
    concat_bytes,
    lookup_sorted,
    merge_counts,
    hash_spans,
)
from skytally.llm.documents import text_bytes

# Marks the start and end of a text.
BOUNDARY_TOKEN = 0
# Never assigned to a word, so it can be used as a wildcard.
ANY_TOKEN = 0xFFFF_FFFF

# A word shape combines the first and last byte's kind, the punctuation count and length // 2.
_KINDS, _MARK_COUNTS, _LENGTHS = 8, 4, 16
_NUM_SHAPES = _KINDS * _KINDS * _MARK_COUNTS * _LENGTHS
# Byte kinds, numbered from 1. Kind 0 is non-ASCII, and the last kind covers all unlisted ASCII.
_BYTE_KINDS = (ascii_lowercase, ascii_uppercase, digits, ".,", "!?", "\"'():;-")
_FIRST_MARK_KIND = 4


class _Words(NamedTuple):
    text: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _split_words(texts: Sequence[bytes]) -> _Words:
    buffer = concat_bytes(texts)
    is_whitespace = (buffer.units == 32) | ((buffer.units >= 9) & (buffer.units <= 13))
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    return _Words(buffer, starts, ends, hash_spans(buffer.units, starts, ends))


def _word_shape_ids(words: _Words) -> np.ndarray:
    byte_to_kind = np.repeat(np.uint8([_KINDS - 1, 0]), 128)
    for kind, characters in enumerate(_BYTE_KINDS, start=1):
        byte_to_kind[list(characters.encode())] = kind
    kinds = byte_to_kind.take(words.text.units)
    punctuation_cumsum = np.cumsum(kinds >= _FIRST_MARK_KIND, dtype=np.int32)
    punctuation_counts = (
        punctuation_cumsum[words.ends - 1] - punctuation_cumsum[words.starts - 1]
    )
    features = (
        kinds[words.starts],
        punctuation_counts,
        kinds[words.ends - 1],
        (words.ends - words.starts) // 2,
    )
    return np.ravel_multi_index(
        features, (_KINDS, _MARK_COUNTS, _KINDS, _LENGTHS), mode="clip"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of known words and their token IDs, numbered from 1 by descending frequency."""

    words: np.ndarray
    tokens: np.ndarray

    @property
    def stutter(self) -> int:
        """The token for the third and later consecutive occurrences of a word.

        An n-gram model scores "the the the" as likely, so repeats get a token that is never trained.
        """
        return 1 + len(self.words) + _NUM_SHAPES

    @property
    def size(self) -> int:
        """The number of tokens."""
        return self.stutter + 1

    def is_unknown(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the out-of-vocabulary (word shape or repetition) tokens."""
        return tokens > len(self.words)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ID of each word in `texts` and the index of the text it belongs to."""
        words = _split_words(texts)
        unique_hashes, inverse_indices = np.unique(words.hashes, return_inverse=True)
        known_tokens = lookup_sorted(self.words, self.tokens, unique_hashes, 0)[
            inverse_indices
        ]
        tokens = np.where(
            known_tokens > 0, known_tokens, 1 + len(self.words) + _word_shape_ids(words)
        )
        is_repeat = words.hashes[1:] == words.hashes[:-1]
        tokens[2:][is_repeat[1:] & is_repeat[:-1]] = self.stutter
        return tokens, words.text.text_of(words.starts)


def build_vocabulary(docs: DataFrame) -> Vocabulary:
    """Build a vocabulary of words seen more than once in `docs`, breaking frequency ties by hash.

    Words that occur once are excluded so that a model can learn the out-of-vocabulary rate.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes = (
                _split_words(chunk["text"].to_pylist()).hashes
                for chunk in iter_chunks([batch])
            )
            word_hashes, counts = merge_counts(
                np.unique(part, return_counts=True) for part in hashes
            )
            yield pa.record_batch({"word": word_hashes.view(np.int64), "uses": counts})

    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_words, "word long, uses long"
    )
    word_counts = (
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where(F.col("uses") > 1)
    )
    word_hashes, frequencies = (column.to_numpy() for column in word_counts.toArrow())
    hash_order = np.argsort(word_hashes.view(np.uint64))
    tokens = np.empty(len(word_hashes), np.uint32)
    tokens[np.argsort(-frequencies[hash_order], kind="stable")] = np.arange(
        1, len(word_hashes) + 1
    )
    return Vocabulary(word_hashes.view(np.uint64)[hash_order], tokens)
