"""Arithmetic, rounding and binning with explicit handling of null, NaN and infinity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.sql_text import double, is_finite_sql, quoted
from fitloom.functions.values import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Return true for a finite number, false for NaN and infinities, and null for null."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def all_finite(columns: Iterable[str]) -> Column:
    """Return true for rows in which all of ``columns`` are finite."""
    return F.expr(
        " AND ".join(is_finite_sql(quoted(name)) for name in columns) or "true"
    )


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def finite_or_none(value: float) -> float | None:
    """Convert a fitted scalar to a float for reporting, or to None if it is NaN or infinite."""
    return float(value) if math.isfinite(value) else None


def is_above(value: ColumnLike, threshold: float) -> Column:
    """Check for a finite number strictly above ``threshold``; a plain ``>`` also matches NaN."""
    value = as_column(value)
    return (value > threshold) & (value < math.inf)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide, returning null instead of raising an error when the denominator is 0."""
    return F.try_divide(numerator, denominator)


def round_half_even(value: ColumnLike, digits: int = 2) -> Column:
    """Round as NumPy does: scale in double precision, round half to even, then scale back."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def cut(
    value: ColumnLike, edges: Sequence[float], labels: Sequence | None = None
) -> Column:
    """Bin a value into the ``(lower, upper]`` intervals defined by ``edges``; null if out of range.

    Bins are numbered from 0 unless ``labels`` is given.
    """
    intervals = list(pairwise(edges))
    if not intervals or any(lower >= upper for lower, upper in intervals):
        raise ValueError("edges must be two or more increasing numbers")
    labels = range(len(intervals)) if labels is None else labels
    value = as_column(value)
    result = F.when(value <= edges[0], None)
    for (_, upper), label in zip(intervals, labels, strict=True):
        result = result.when(value <= upper, label)
    return result


def threshold_label(
    value: ColumnLike, threshold: float, labels: Sequence = (0, 1)
) -> Column:
    """Label finite positive values as low (up to ``threshold``) or high; null for all others."""
    return cut(finite_or_null(value), [0, threshold, math.inf], labels)


def equal_width_bin(value: ColumnLike, low: float, high: float, n_bins: int) -> Column:
    """Return the zero-based bin index among ``n_bins`` equal-width bins over ``[low, high]``.

    The last bin includes ``high``. If ``low`` equals ``high``, every value maps to bin 0.
    """
    if low == high:
        return F.lit(0)
    bin_index = F.floor((as_column(value) - low) * float(n_bins) / (high - low))
    return F.least(bin_index, F.lit(n_bins - 1)).cast("int")


def weighted_sum(
    terms: Sequence[str], weights: Sequence[float], constant: float = 0.0
) -> Column:
    """Return the weighted sum of the SQL expressions in ``terms``, plus ``constant``."""
    products = (
        f"{term} * {double(weight)}"
        for term, weight in zip(terms, weights, strict=True)
    )
    return F.expr(" + ".join([double(constant), *products]))
