"""Text normalisation to templates, with typed placeholders for numbers, names and units.

"Tom drives 60 km in two hours" and "Maria drives 4.5 miles in 20 minutes" share the template
"NAME drives NUMBER UNIT in NUMBER UNIT". Case, punctuation and spacing are ignored. Whether a token
becomes a placeholder depends only on that token and the previous one, so a passage has the same
template wherever it appears.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.arrays import (
    HASH_BASE,
    concat_code_points,
    lower_case,
    map_code_points,
    hash_spans,
)

# Token kinds. A common word stays literal even when capitalised or preceded by a number.
WORD, COMMON, NUMBER, UNIT, NAME = range(5)

# English function words and verbs that typically start a problem statement.
COMMON_WORDS = """
    a an the this that these those each every all some any no not i you he she it we they his her
    its their our my your there and or but if then than so as of in on at to for from by with per
    after before is are was were be has have had do does did can could will would what which who
    whom whose when where why how more less many much plus minus times find calculate compute solve
    given let suppose
""".split()
# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money; plurals formed with "s" also match.
UNIT_WORDS = """
    mm cm km millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard mile
    mph mg kg gram kilogram ounce pound lb ton ml liter litre cup pint quart gallon second minute
    hour day week month year cent dollar euro percent degree
""".split()

# Character classes. Each sign (such as "$") and each ideograph is a separate token.
_BLANK, _LETTER, _DIGIT, _SIGN, _IDEOGRAPH = range(5)
_FIRST_IDEOGRAPH = "⺀"


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and character >= _FIRST_IDEOGRAPH:
        return _IDEOGRAPH
    if category == "Sc" or character in "%°":
        return _SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _BLANK)


class Tokens(NamedTuple):
    """Parallel arrays of each token's text index, span in code points, hash and kind."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray
    kinds: np.ndarray

    @property
    def is_slot(self) -> np.ndarray:
        """Whether each token is a placeholder."""
        return self.kinds >= NUMBER

    def window_hashes(
        self, widths: Sequence[int], seed: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the hashes of the template windows starting at each token.

        Windows that cross a text boundary are included; filter them with `within_one_text`.
        """
        template = np.where(self.is_slot, self.kinds, self.values)
        hashes = np.full(len(template) + 1, seed + 1, np.uint64)
        for width in range(1, max(widths, default=0) + 1):
            hashes = (hashes[:-1] + template[width - 1 :]) * HASH_BASE
            hashes ^= hashes >> 29
            if width in widths:
                yield width, hashes

    def within_one_text(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Filter `window_starts` to the windows that do not cross a text boundary."""
        return window_starts[
            self.rows[window_starts] == self.rows[window_starts + width - 1]
        ]


class Canonicaliser:
    """Tokenises texts into both literal and template form."""

    def __init__(self):
        plurals = [f"{unit}s" for unit in UNIT_WORDS]
        kind_by_word = dict.fromkeys(COMMON_WORDS, COMMON) | dict.fromkeys(
            NUMBER_WORDS, NUMBER
        )
        kind_by_word |= dict.fromkeys(UNIT_WORDS + plurals, UNIT)
        codes, bounds = concat_code_points(list(kind_by_word))
        self._listed = hash_spans(codes.astype(np.uint32), bounds[:-1] + 1, bounds[1:])
        self._listed_kinds = np.uint8([*kind_by_word.values(), WORD])

    def readings(self, texts: Sequence[str]) -> tuple[Tokens, Tokens]:
        """Return the literal tokens and the template tokens of `texts`."""
        concatenated = concat_code_points(texts)
        codes = concatenated.units
        classes = map_code_points(codes, _character_class, np.uint8)
        is_digit = classes == _DIGIT
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        classes[between_digits[np.isin(codes[between_digits], list(b".,/:"))]] = _DIGIT
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] >= _SIGN)) + 1
        )
        is_token = classes[boundaries[:-1]] != _BLANK
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        lowered = map_code_points(codes, lower_case, np.uint32)
        hashes = hash_spans(lowered, starts, ends)

        vocab_idx = (
            pc.index_in(pa.array(hashes), pa.array(self._listed))
            .fill_null(-1)
            .to_numpy()
        )
        kinds = self._listed_kinds[vocab_idx]
        kinds[classes[starts] == _DIGIT] = NUMBER
        kinds[classes[starts] == _SIGN] = UNIT
        is_capitalised = (lowered[starts] != codes[starts]) & (
            lowered[ends - 1] == codes[ends - 1]
        )
        kinds[is_capitalised & (kinds == WORD)] = NAME
        gaps = starts[1:] - ends[:-1]
        is_adjacent = (gaps == 0) | (
            (gaps == 1) & np.isin(codes[ends[:-1]], list(b" -"))
        )
        # Treat a word directly after a number as its unit, as in "3 apples".
        kinds[1:][is_adjacent & (kinds[:-1] == NUMBER) & (kinds[1:] == WORD)] = UNIT
        # Collapse multi-word placeholders such as "Mary Ann" or "twenty-five" to their first token.
        keep = np.ones(len(kinds), bool)
        keep[1:] = ~(is_adjacent & (kinds[1:] >= NUMBER) & (kinds[1:] == kinds[:-1]))

        rows = concatenated.text_of(starts)
        text_offsets = concatenated.bounds[rows] + 1
        tokens = Tokens(rows, starts - text_offsets, ends - text_offsets, hashes, kinds)
        return tokens._replace(kinds=np.zeros_like(kinds)), Tokens(
            *(arr[keep] for arr in tokens)
        )
