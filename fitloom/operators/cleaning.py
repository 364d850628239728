"""Column selection and handling of missing and non-finite values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql_text import is_finite_sql, finite_or_null_sql, quoted

_FLOAT_TYPES = ("double", "float")


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str = "the input"
) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing_cols)}")


def require_features(df: DataFrame, features: Sequence[str], label: str) -> None:
    """Validate up front that the feature and label columns exist and the label is not a feature."""
    require_columns(df, [*features, label])
    if label in features:
        raise ValueError(f"the label {label} cannot also be a feature")


def project(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the ``keep`` columns by name or position, then apply ``drop`` and ``rename``."""
    names = df.columns
    if keep is not None:
        names = [
            names[column] if isinstance(column, int) else column for column in keep
        ]
    require_columns(df, [*names, *drop, *(rename or {})])
    selected_df = df.select(*(quoted(name) for name in names if name not in drop))
    return selected_df.withColumnsRenamed(dict(rename or {}))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence. Useful after a join."""
    names = df.columns
    positional_df = df.toDF(*(f"c{position}" for position in range(len(names))))
    select_exprs = (
        f"c{names.index(name)} AS {quoted(name)}" for name in dict.fromkeys(names)
    )
    return positional_df.selectExpr(*select_exprs)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given SQL types."""
    return df.withColumns(
        {name: F.col(quoted(name)).cast(dtype) for name, dtype in types.items()}
    )


def missing_value_predicates(df: DataFrame) -> dict[str, str]:
    """Return a SQL predicate per column that matches nulls, plus NaN in floating-point columns."""
    return {
        name: (
            f"({quoted(name)} IS NULL OR isnan({quoted(name)}))"
            if dtype in _FLOAT_TYPES
            else f"{quoted(name)} IS NULL"
        )
        for name, dtype in df.dtypes
    }


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the named columns."""
    return df.withColumns(
        {name: F.expr(finite_or_null_sql(quoted(name))) for name in columns}
    )


def drop_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the named columns."""
    dtypes = dict(df.dtypes)
    predicates = (
        (
            is_finite_sql(quoted(name))
            if dtypes[name] in _FLOAT_TYPES
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in columns
    )
    return df.filter(" AND ".join(predicates) or "true")
