"""Regex-based secret scanning with a trigram index as a prefilter.

Each rule's pattern is compiled to a Boolean query over trigrams. The regex runs only on texts whose
postings satisfy that query; a rule without required trigrams needs a full scan. `scan_secrets`
indexes and scans in one pass. To rescan a corpus with new rules, persist the output of
`index_corpus` once and use `scan_index`.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.llm.arrays import iter_chunks, decode_texts
from skytally.llm.documents import doc_id, text_bytes
from skytally.llm.trigram_index import (
    SEGMENT_ROWS,
    build_postings,
    candidates,
    build_trigram_query,
)

_SEGMENT_BYTES = 1 << 19
_SEGMENT_COLUMNS = ["doc_ids", "texts", "postings"]
_SEGMENT_SCHEMA = "doc_ids array<long>, texts array<binary>, postings binary"
_FINDINGS_SCHEMA = "doc_id long, spans array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Capture `group` of each `pattern` match is reported if it has at least `min_length` characters.
    Matches are leftmost and non-overlapping. Patterns use Python syntax with `re.ASCII`. With
    `whole_match`, the length check still applies to the group, but the span covers the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----"
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", group=1, min_length=3),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class _Scanner:
    """Scans index segments using rules compiled to regexes and trigram queries."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [
            (
                rule,
                re.compile(rule.pattern, re.ASCII),
                build_trigram_query(rule.pattern),
            )
            for rule in rules
        ]

    def scan(self, segment: pa.RecordBatch, postings: np.ndarray) -> pa.RecordBatch:
        """Return the findings for each text in one segment."""
        texts = decode_texts(segment)
        findings: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for rule, pattern, query in self._rules:
            for row in np.flatnonzero(candidates(query, postings, len(texts))):
                findings[row] += [
                    (rule.kind, *match.span(0 if rule.whole_match else rule.group))
                    for match in pattern.finditer(texts[row])
                    if match.end(rule.group) - match.start(rule.group)
                    >= rule.min_length
                ]
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        sorted_spans = pa.array(
            [sorted(spans, key=lambda s: s[1]) for spans in findings],
            pa.list_(span_type),
        )
        return pa.record_batch({"doc_id": segment["doc_id"], "spans": sorted_spans})


def _build_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for segment in iter_chunks(batches, _SEGMENT_BYTES, SEGMENT_ROWS):
        yield segment, build_postings(segment["text"].to_pylist())


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each document's `doc_id` and the `spans` of any detected secrets.

    A span has a `kind`, and a `start` and exclusive `end` in code points; the secret itself is
    not copied. Spans are sorted by start, then by rule order, and spans from different rules may
    overlap. Null and empty texts have no spans. Duplicate rows get the same result.
    """
    scanner = _Scanner(rules)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, postings in _build_segments(batches):
            yield scanner.scan(segment, postings)

    return docs.select(doc_id(), text_bytes()).mapInArrow(
        scan_partition, _FINDINGS_SCHEMA
    )


def index_corpus(docs: DataFrame) -> DataFrame:
    """Build a trigram index with one row per segment, holding its texts and their postings."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, postings in _build_segments(batches):
            ids, texts = (
                pa.ListArray.from_arrays([0, len(segment)], c) for c in segment.columns
            )
            yield pa.record_batch([ids, texts, [postings.tobytes()]], _SEGMENT_COLUMNS)

    return docs.select(doc_id(), text_bytes()).mapInArrow(
        index_partition, _SEGMENT_SCHEMA
    )


def scan_index(
    index: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan an index built by `index_corpus`, returning the same result as `scan_secrets`."""
    scanner = _Scanner(rules)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, postings in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            segment = pa.record_batch({"doc_id": ids.values, "text": texts.values})
            yield scanner.scan(segment, np.frombuffer(postings.as_py(), "<u4"))

    return index.select(_SEGMENT_COLUMNS).mapInArrow(scan_partition, _FINDINGS_SCHEMA)
