"""Counts and keys derived from text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.values import ColumnLike, as_column


def word_count(text: ColumnLike) -> Column:
    """Count words delimited by Unicode whitespace."""
    return F.regexp_count(text, F.lit(r"(?U)\S+"))


def syllable_count(text: ColumnLike, mode: str = "literal") -> Column:
    """Estimate syllables from the vowel groups (runs of a, e, i, o, u) in the lowercased text.

    ``"corrected"`` is the usual heuristic: vowel groups minus one for a trailing e, and at least 1.
    ``"literal"`` is the variant used as a feature by the campaign models. It also checks whether
    the text starts with two non-vowels, and can be negative: "the" gives -1.
    """
    # Matching both ASCII cases is much cheaper than lowercasing. Dotted capital I is the only other
    # letter whose lowercase form contains a vowel or has a different length.
    text = F.replace(text, F.lit("İ"), F.lit("İ".lower()))
    n_vowel_groups = F.regexp_count(text, F.lit("[aeiouAEIOU]+"))
    ends_with_e = text.endswith("e") | text.endswith("E")
    if mode == "corrected":
        return F.when(
            text.isNotNull(),
            F.greatest(n_vowel_groups - ends_with_e.cast("int"), F.lit(1)),
        )
    if mode != "literal":
        raise ValueError(f"unknown mode {mode!r}; use 'literal' or 'corrected'")
    length = F.length(text)
    starts_with_two_non_vowels = text.rlike(r"\A[^aeiouAEIOU]{2}")
    return (
        F.when(length == 0, 1)
        .when(ends_with_e & starts_with_two_non_vowels, n_vowel_groups - (length - 1))
        .when(ends_with_e, 1)
        .otherwise(n_vowel_groups + starts_with_two_non_vowels.cast("int"))
    )


def composite_key(parts: Sequence[ColumnLike], separator: str = "_") -> Column:
    """Concatenate values into a composite string key, which is null if any part is null."""
    first, *rest = (as_column(part).cast("string") for part in parts)
    return F.concat(first, *(F.concat(F.lit(separator), part) for part in rest))
