"""Helpers for building SQL expression strings.

An expression over dozens of columns is much faster to build from one string than from hundreds of
``Column`` calls, each of which is a round trip from Python to the JVM.

These expressions are also kept short. Whole-stage code generation compiles a stage into one method,
and the JVM does not JIT-compile methods over 8 KB, so they run ten times slower. For the same
reason, aggregations over many columns unpivot the columns into rows first.
"""

from __future__ import annotations

import math


def quoted(name: str) -> str:
    """Quote a column name so that it can contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def is_finite_sql(expression: str) -> str:
    """Build a finiteness check that allows predicate pushdown. Spark sorts NaN above infinity."""
    return f"({expression} > double('-inf') AND {expression} < double('inf'))"


def finite_or_null_sql(expression: str) -> str:
    """Build a SQL expression that replaces NaN and infinities with null."""
    return f"if(abs({expression}) < double('inf'), {expression}, NULL)"
