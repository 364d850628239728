"""Sufficient statistics for linear methods: counts, means and centered second moments of vectors.

Moments are centered per batch and merged with the pairwise update of Chan, Golub and LeVeque (1979),
so large means cause no loss of precision and a constant column has a scatter of exactly 0.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.values import ColumnLike, as_column
from fitloom.operators.blocks import Block, AggregationPass, aggregate_once


class Moments(NamedTuple):
    """``scatter`` is the sum of the outer products of the centered vectors, or its diagonal."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviation of each feature."""
        return np.sqrt(np.diag(self.scatter) / self.n)


def moments(df: DataFrame, vector: ColumnLike) -> Moments | None:
    """Compute the moments of a column of finite vectors in one pass, or None for empty input."""
    return moments_by_class(df, vector, F.lit(0)).get(0)


def moments_by_class(
    df: DataFrame, vector: ColumnLike, label: ColumnLike, diagonal: bool = False
) -> dict[int, Moments]:
    """Compute per-class moments in one pass for a low-cardinality integer or boolean label.

    With ``diagonal``, memory usage is linear rather than quadratic in the vector length.
    """
    labeled_df = df.select(
        as_column(vector).alias("x"), as_column(label).cast("int").alias("label")
    )
    aggregation = AggregationPass(
        partial(_moments_per_class, diagonal), _merge_per_class
    )
    class_stats = aggregate_once(labeled_df, aggregation) or {}
    return {label: Moments(*stats) for label, stats in class_stats.items()}


def matrix_moments(matrix: np.ndarray, diagonal: bool = False) -> tuple:
    """Return the ``Moments`` fields (count, mean, scatter) for the rows of a matrix."""
    shifted = matrix - matrix[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    scatter = (
        np.einsum("ij,ij->j", shifted, shifted) if diagonal else shifted.T @ shifted
    )
    return len(matrix), matrix[0] + offset, scatter


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Combine the moments of two disjoint sets of rows."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    n = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = (
        delta * delta if scatter_left.ndim == 1 else np.outer(delta, delta)
    ) * (n_left * n_right / n)
    return (
        n,
        mean_left + delta * (n_right / n),
        scatter_left + scatter_right + scatter_between,
    )


def _moments_per_class(diagonal: bool, block: Block) -> dict:
    return {
        int(label): matrix_moments(block["x"][block["label"] == label], diagonal)
        for label in np.unique(block["label"])
    }


def _merge_per_class(left: dict, right: dict) -> dict:
    merged = {
        label: merge_moments(left[label], right[label]) for label in left.keys() & right
    }
    return left | right | merged
