"""URL parsing and rules that allow or block a path prefix on a host and its subdomains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import ascii_lower, text_or_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a ``path`` prefix on a lowercase ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/en/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the text from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none matches).

    The longest matching rule takes precedence, and ties go to block rules. Host and path are empty
    if the URL is null or has no ``://``. Existing columns with these names are replaced.
    """
    url, host = text_or_empty(url_col), F.col("host")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
        )
    ]
    best_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_df = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    return with_struct_fields(parsed_df, best_match, ["rule", "verdict"])
