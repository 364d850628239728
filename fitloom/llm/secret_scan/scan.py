"""Detect secrets in text using known patterns and literals that flow into sensitive names."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.arrow_text import with_kernel_columns
from fitloom.llm.frames import column
from fitloom.llm.secret_scan.flow import SENSITIVE_NAME_WEIGHTS, score_literals
from fitloom.operators.joins import unique_column_name

# Patterns that are always reported, as (regex, minimum length of its last capture group).
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
_COMPILED_PATTERNS = [
    (kind, re.compile(regex, re.ASCII), min_length)
    for kind, (regex, min_length) in _PATTERNS.items()
]

# Every finding requires one of these, so a single fast search filters out most texts.
_PREFILTER_KEYWORDS = "|".join(
    dict.fromkeys(words.split()[-1] for words in SENSITIVE_NAME_WEIGHTS)
)
_PREFILTER_PATTERN = f"(?i:{_PREFILTER_KEYWORDS})|AKIA|[0-9a-f]{{32}}"

PATTERN_KINDS = tuple(_PATTERNS)
LITERAL_KIND = "literal"


class Secret(NamedTuple):
    """A finding spanning the zero-based code point offsets ``[start, end)``.

    ``target`` is the sensitive name that the value flows into, if any.
    """

    kind: str
    start: int
    end: int
    target: str | None
    score: float


def find_secrets(
    docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``secrets`` column with each row's findings, sorted by start offset.

    A pattern match has that pattern's kind and a score of 1. A literal has the kind ``literal``
    and a score that increases with the sensitivity of its target name and with its own length and
    character diversity. Findings may overlap; ties on start offset are ordered assign, access, hex,
    literal. Null and empty texts have no findings. All rows are preserved, including duplicates.
    """

    def kernel(batches: Iterator[pa.Array]):
        for texts in batches:
            yield [
                [
                    detect_secrets_in_text(text, min_score)
                    for text in _prefilter_texts(texts)
                ]
            ]

    fields = "kind: string, start: int, end: int, target: string, score: double"
    return with_kernel_columns(
        docs, text_col, kernel, f"secrets array<struct<{fields}>>"
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``mask``, merging overlapping spans.

    Texts without findings, including nulls, and all other columns are unchanged.
    """
    temp_col = unique_column_name(docs, "redacted")

    def kernel(batches: Iterator[pa.Array]):
        for texts in batches:
            yield [
                [
                    _redact_text(text, mask, min_score)
                    for text in _prefilter_texts(texts)
                ]
            ]

    redacted_df = with_kernel_columns(docs, text_col, kernel, f"{temp_col} string")
    return redacted_df.withColumn(
        text_col, F.coalesce(temp_col, column(text_col))
    ).drop(temp_col)


def detect_secrets_in_text(text: str, min_score: float = 0.5) -> list[Secret]:
    """Return the secrets found in ``text``, sorted by start offset."""
    findings = [
        Secret(kind, *match.span(), None, 1.0)
        for kind, pattern, min_length in _COMPILED_PATTERNS
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    literals = (Secret(LITERAL_KIND, *literal) for literal in score_literals(text))
    findings += [literal for literal in literals if literal.score >= min_score]
    return sorted(findings, key=lambda secret: secret.start)


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts that cannot contain a secret with empty strings."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def _redact_text(text: str, mask: str, min_score: float) -> str | None:
    """Return the redacted text, or None if it is clean, to avoid serializing it back to the JVM."""
    segments, position = [], 0
    for secret in detect_secrets_in_text(text, min_score):
        if secret.start >= position:
            segments.append(text[position : secret.start])
        position = max(position, secret.end)
    return mask.join([*segments, text[position:]]) if segments else None
