"""Feature vectors represented as arrays of doubles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.sql_text import quoted
from fitloom.functions.values import ColumnLike, flag_equals


def vector_from_terms(terms: Sequence[str]) -> Column:
    """Build a vector from SQL expressions of type double."""
    return F.expr(
        f"array({', '.join(terms)})" if terms else "cast(array() AS array<double>)"
    )


def assemble_vector(input_cols: Sequence[str], intercept: bool = False) -> Column:
    """Assemble columns into a vector, optionally prepending a constant 1 for the intercept."""
    terms = [f"double({quoted(name)})" for name in input_cols]
    return vector_from_terms(["1D", *terms] if intercept else terms)


def element_terms(vector_col: str, indices: Iterable[int]) -> list[str]:
    """Return SQL expressions for the elements of a vector column at zero-based ``indices``."""
    return [f"{quoted(vector_col)}[{index}]" for index in indices]


def select_elements(vector_col: str, indices: Iterable[int]) -> Column:
    """Return the subvector of the elements at ``indices``."""
    return vector_from_terms(element_terms(vector_col, indices))


def vector_to_columns(vector_col: str, output_cols: Sequence[str]) -> list[Column]:
    """Extract the leading elements of a vector into columns named ``output_cols``."""
    terms = element_terms(vector_col, range(len(output_cols)))
    return [
        F.expr(f"{term} AS {quoted(name)}") for term, name in zip(terms, output_cols)
    ]


def one_hot_label(label: ColumnLike, classes: int) -> Column:
    """One-hot encode a class index as a target vector."""
    return F.array(*(flag_equals(label, index) for index in range(classes)))


def euclidean_distance(left_col: str, right_col: str, n_dims: int) -> Column:
    """Return the Euclidean distance between two vector columns of length ``n_dims``."""
    pairs = zip(
        element_terms(left_col, range(n_dims)), element_terms(right_col, range(n_dims))
    )
    return F.expr(f"sqrt({' + '.join(f'({a} - {b}) * ({a} - {b})' for a, b in pairs)})")
