"""Recoding, lookups and flags for categorical values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def map_values(
    value: ColumnLike, mapping: Mapping, default: Column | None = None
) -> Column:
    """Look up the value in ``mapping``. Unmapped values become ``default``, or null if unset."""
    value = as_column(value)
    result = F.when(F.lit(False), None)
    for old, new in mapping.items():
        result = result.when(value == old, new)
    return result.otherwise(default)


def recode(value: ColumnLike, mapping: Mapping) -> Column:
    """Replace values found in ``mapping`` and leave the rest unchanged."""
    return map_values(value, mapping, default=as_column(value))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def flag_equals(value: ColumnLike, expected: object) -> Column:
    """Return 1 if the value equals ``expected``, otherwise 0 (including for null)."""
    return flag(as_column(value) == expected)


def fill_missing(value: ColumnLike, fallback: ColumnLike) -> Column:
    """Replace null and NaN values with ``fallback``."""
    return F.coalesce(F.nanvl(value, fallback), fallback)
