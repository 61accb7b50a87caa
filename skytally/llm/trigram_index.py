"""A trigram index for finding candidate texts for a regular expression (Cox, 2012).

The index is partitioned by document: each segment holds the postings of a few hundred texts, so
building and querying need no shuffle, and frequent trigrams do not become hot keys. Trigrams are
three bytes of UTF-8 with A to Z lower-cased.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

import numpy as np

from skytally.llm.arrays import concat_bytes, run_start_mask

# A posting is a trigram followed by one byte holding the text's row index within its segment.
SEGMENT_ROWS = 256

# Subpatterns that can match more than this many strings are not enumerated.
_MAX_EXACT_STRINGS = 8
_REPEAT_OPCODES = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches texts that satisfy every part (a trigram or a nested query)."""

    parts: frozenset = frozenset()


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches texts that satisfy at least one part."""

    parts: frozenset


Query = bytes | AllOf | AnyOf

# The query for a pattern with no required trigrams, which needs a full scan.
MATCH_ALL = AllOf()


def _all_of(parts: Iterable[Query]) -> Query:
    clauses = {
        p for part in parts for p in (part.parts if isinstance(part, AllOf) else [part])
    }
    return clauses.pop() if len(clauses) == 1 else AllOf(frozenset(clauses))


def _any_of(parts: Iterable[Query]) -> Query:
    clauses = set(parts)
    if MATCH_ALL in clauses:
        return MATCH_ALL
    return clauses.pop() if len(clauses) == 1 else AnyOf(frozenset(clauses))


def _as_query(analysis: set[bytes] | Query) -> Query:
    if not isinstance(analysis, set):
        return analysis
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in analysis)


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact set of strings a node sequence matches if it is small, otherwise a query."""
    required, exact_strings = [], {b""}
    for opcode, argument in nodes:
        analysis = _analyse_node(opcode.name, argument)
        if not isinstance(analysis, set):
            required, exact_strings = [*required, exact_strings, analysis], {b""}
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyse_node(opcode: str, argument) -> set[bytes] | Query:
    if opcode == "LITERAL":
        return {chr(argument).encode().lower()}
    if opcode == "RANGE" and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
        return {
            chr(code).encode().lower() for code in range(argument[0], argument[1] + 1)
        }
    if opcode == "IN":
        return _merge_alternatives([_analyse_sequence([member]) for member in argument])
    if opcode == "BRANCH":
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    # Unicode case folding is broader than the index's, so Unicode groups fall back to MATCH_ALL.
    if opcode == "SUBPATTERN" and not argument[1] & syntax.SRE_FLAG_UNICODE:
        return _analyse_sequence(argument[3])
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        if min_repeats:
            repeated = _analyse_sequence(list(body) * min(min_repeats, 3))
            return repeated if min_repeats == max_repeats <= 3 else _as_query(repeated)
        if max_repeats == 1:
            return _merge_alternatives([{b""}, _analyse_sequence(body)])
    return MATCH_ALL


def _merge_alternatives(alternatives: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match of `pattern` under `re.ASCII`."""
    return _as_query(_analyse_sequence(_parser.parse(pattern, re.ASCII)))


def build_postings(texts: Sequence[bytes]) -> np.ndarray:
    """Build the sorted, deduplicated postings for up to `SEGMENT_ROWS` texts."""
    data, bounds = concat_bytes([text.lower() for text in texts])
    data = data.astype("<u4")
    row_indices = np.repeat(np.arange(len(texts), dtype="<u4"), np.diff(bounds))
    postings = data[:-2] << 24 | data[1:-1] << 16 | data[2:] << 8 | row_indices[:-1]
    postings.sort()
    return postings[run_start_mask(postings)]


def candidates(query: Query, postings: np.ndarray, num_rows: int) -> np.ndarray:
    """Return a Boolean mask of which of a segment's `num_rows` texts satisfy `query`."""
    if isinstance(query, bytes):
        prefix = np.uint32(int.from_bytes(query) << 8)
        start = postings.searchsorted(prefix)
        end = postings.searchsorted(prefix | 0xFF, "right")
        mask = np.zeros(num_rows, bool)
        mask[postings[start:end] & 0xFF] = True
        return mask
    masks = (candidates(part, postings, num_rows) for part in query.parts)
    if isinstance(query, AllOf):
        return reduce(np.logical_and, masks, np.ones(num_rows, bool))
    return reduce(np.logical_or, masks)
