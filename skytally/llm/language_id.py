"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of a text or language. Words are
lowercased and padded with a space on each side; ties are broken by code point. The out-of-place
distance from a document to a language sums the rank differences of the n-grams in the document's
profile, with a fixed penalty for those missing from the language's profile.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    iter_chunks,
    decode_texts,
    concat_code_points,
    lookup_sorted,
    lower_case,
    merge_counts,
    map_code_points,
)
from skytally.llm.documents import doc_id, text_bytes

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 500

# An n-gram is encoded as an integer of up to three code points, preserving lexicographic order.
_CODE_BITS = 21
_SPACE = ord(" ")
_EMPTY_NGRAM = 0


def _letter_or_space(character: str) -> int:
    return (
        lower_case(character) if unicodedata.category(character)[0] in "LM" else _SPACE
    )


def _grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-, 2- and 3-gram (or `_EMPTY_NGRAM`) at each character, and the text offsets."""
    codes, offsets = concat_code_points(texts)
    letters = np.append(
        map_code_points(codes, _letter_or_space, np.int64), [_SPACE, _SPACE]
    )
    first = letters[:-2]
    second = letters[1:-1]
    third = letters[2:]
    unigrams = first << 2 * _CODE_BITS
    bigrams = unigrams | second << _CODE_BITS
    ngrams = np.empty((len(codes), 3), np.int64)
    ngrams[:, 0] = unigrams * (first != _SPACE)
    ngrams[:, 1] = bigrams * ((first != _SPACE) | (second != _SPACE))
    ngrams[:, 2] = (bigrams | third) * (second != _SPACE)
    return ngrams, offsets


def _count(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, counts = np.unique(ngrams, return_counts=True)
    return distinct[distinct != _EMPTY_NGRAM], counts[distinct != _EMPTY_NGRAM]


def _decode_ngram(gram: int) -> str:
    codes = (
        gram >> position * _CODE_BITS & (2**_CODE_BITS - 1) for position in (2, 1, 0)
    )
    return "".join(map(chr, codes)).rstrip("\0")


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(letter) << position * _CODE_BITS
        for letter, position in zip(gram, (2, 1, 0))
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` n-grams per language, most frequent first. The fields are JSON-serializable."""

    ranked: dict[str, list[str]]
    size: int = PROFILE_SIZE


def fit_language_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Build a profile for each `lang` from all of its `text`.

    Rows with a null language or no letters are ignored; duplicate rows each count. All profiles
    are sent to every task, so more than `max_languages` languages raises a `ValueError`.
    """

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                chunks = iter_chunks([batch.filter(pc.equal(batch["lang"], lang))])
                ngrams, freqs = merge_counts(
                    _count(_grams(decode_texts(chunk))[0]) for chunk in chunks
                )
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "uses": freqs})

    labelled = docs.where(F.col("lang").isNotNull()).select("lang", text_bytes())
    counts = labelled.mapInArrow(count_by_language, "lang string, gram long, uses long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    )
    top_ngrams = totals.withColumn("rank", rank).where(F.col("rank") <= size)
    ranked_ngrams = F.array_sort(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    return LanguageProfiles(
        {lang: list(map(_decode_ngram, ngrams)) for lang, ngrams in profiles}, size
    )


class _ProfileMatcher:
    """Matches texts to profiles using a rank matrix: one row per n-gram, one column per language."""

    def __init__(self, profiles: LanguageProfiles):
        self._size = profiles.size
        self._languages = sorted(profiles.ranked)
        ranked = [
            list(map(_encode_ngram, profiles.ranked[lang])) for lang in self._languages
        ]
        self._grams = np.unique(
            np.int64([ngram for ngrams in ranked for ngram in ngrams])
        )
        self._rows = np.arange(len(self._grams))
        # The default rank always incurs the maximum penalty. The last row is for unknown n-grams.
        self._ranks = np.full(
            (len(self._grams) + 1, len(ranked)), 2 * self._size, np.int32
        )
        for column, ngrams in enumerate(ranked):
            self._ranks[np.searchsorted(self._grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str, ngrams: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score, given a text and its n-grams."""
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        distinct, counts = _count(ngrams)
        top_ngrams = distinct[np.argsort(-counts, kind="stable")[: self._size]]
        ranks = self._ranks[lookup_sorted(self._grams, self._rows, top_ngrams, -1)]
        distances = np.minimum(
            np.abs(ranks.T - np.arange(len(top_ngrams))), self._size
        ).sum(axis=1)
        best = distances.argmin()
        return self._languages[best], 1 - distances[best] / (
            len(top_ngrams) * self._size
        )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language from its full `text`: `doc_id`, `lang_pred` and `score`.

    The score is 1 for identical profiles and 0 for disjoint ones. Ties go to the first language in
    code point order. The result is "und" with score 0 if the text is null or has no letters, or if
    there are no profiles. Duplicate rows get the same prediction.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _ProfileMatcher(profiles)
        for chunk in iter_chunks(batches):
            texts = decode_texts(chunk)
            ngrams, offsets = _grams(texts)
            langs, scores = zip(
                *map(matcher.nearest, texts, np.split(ngrams, offsets[1:-1]))
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": langs, "score": scores}
            )

    texts = docs.select(doc_id(), text_bytes())
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")
