"""Distributed k-means using Lloyd's algorithm on the full dataset.

Centers are initialized from a small weighted sketch, sampled as in k-means|| (Bahmani et al. 2012).
Multiple initializations on the sketch need no extra passes and reduce the full-data iterations.
Unlike MLlib's estimator, this supports k = 1, never leaves a cluster empty if a row could fill it,
and lets fits for multiple values of k or multiple feature spaces share passes over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.hashing import uniform_per_id
from fitloom.functions.values import ColumnLike
from fitloom.operators.blocks import (
    Block,
    Fit,
    AggregationPass,
    map_vectors,
    row_blocks,
    row_tiles,
    combine_fits,
)
from fitloom.session import create_local_df

MAX_ITERATIONS = 500

_SKETCH_PASSES = 3
_SAMPLES_PER_PASS = 256
_N_INIT = 10
_SKETCH_ITERATIONS = 100
_MODEL_SCHEMA = "cluster int, n_rows bigint, center array<double>, anchor array<double>, cost double"


class Sketch(NamedTuple):
    """Centroids and sizes of a few hundred micro-clusters that summarize the full dataset."""

    points: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class KMeansModel:
    """A fitted k-means model, with clusters ordered by descending size, then by minimum row id.

    Rows are assigned to the nearest of ``anchors``, and ``centers`` are the resulting cluster means.
    The two are equal at convergence. ``cost`` is the sum of squared distances to the anchors.
    """

    anchors: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray
    cost: float

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> KMeansModel:
        """Load a model from a DataFrame produced by ``to_frame``."""
        rows = sorted(
            model_df.select("cluster", "anchor", "center", "n_rows", "cost").collect()
        )
        _, anchors, centers, sizes, costs = map(np.array, zip(*rows))
        return cls(anchors, centers, sizes, float(costs[0]))

    def transform(self, df: DataFrame, vector: ColumnLike) -> DataFrame:
        """Add each row's ``cluster`` and its ``distance`` to that cluster's mean."""
        assigned_df = df.withColumn("_placed", self._placement(vector))
        columns = {
            "cluster": F.col("_placed")[0].cast("int"),
            "distance": F.col("_placed")[1],
        }
        return assigned_df.withColumns(columns).drop("_placed")

    def cluster(self, vector: ColumnLike) -> Column:
        """Return the index of the cluster assigned to each vector."""
        return self._placement(vector)[0].cast("int")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its size, center, anchor and the total model cost."""
        clusters = zip(
            self.sizes.tolist(), self.centers.tolist(), self.anchors.tolist()
        )
        rows = [
            (cluster_id, *fields, self.cost)
            for cluster_id, fields in enumerate(clusters)
        ]
        return create_local_df(spark, rows, _MODEL_SCHEMA)

    def _placement(self, vector: ColumnLike) -> Column:
        return map_vectors(
            vector, partial(_assign_clusters, self.anchors, self.centers)
        )


def fit_kmeans(
    df: DataFrame,
    id_col: str,
    vector: ColumnLike,
    k: int,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
    make_blocks: Callable = row_blocks,
) -> KMeansModel:
    """Fit k-means until the assignments converge. Empty input yields a model with no clusters.

    Partitioning and row order affect only rounding; ``make_blocks=shuffled_blocks`` avoids that too.
    """
    with make_blocks(df, id_col, x=vector) as blocks:
        if not blocks.n_rows:
            return KMeansModel(
                np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0, int), 0.0
            )
        initial_centers = initialize_centers(
            blocks.run(build_sketch("x", seed)), k, seed
        )
        return blocks.run(lloyd("x", initial_centers, max_iterations))


def kmeans_elbow(
    df: DataFrame,
    id_col: str,
    vector: ColumnLike,
    max_k: int,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the ``cost`` for each ``k`` from 1 to ``max_k``. The cost is non-increasing in k."""
    rows = []
    with row_blocks(df, id_col, x=vector) as blocks:
        if blocks.n_rows:
            sketch = blocks.run(build_sketch("x", seed))
            make_fit = partial(lloyd, "x", max_iterations=max_iterations)
            initial_centers = (
                initialize_centers(sketch, k, seed) for k in range(1, max_k + 1)
            )
            models = blocks.run(combine_fits(map(make_fit, initial_centers)))
            for k in range(1, max_k):
                if models[k].cost > models[k - 1].cost:
                    # Duplicating a center adds an empty cluster, which lloyd() reinitializes.
                    previous = models[k - 1]
                    refit = blocks.run(
                        make_fit(np.vstack([previous.anchors, previous.anchors[:1]]))
                    )
                    models[k] = min(refit, previous, key=lambda model: model.cost)
            rows = [
                (k, blocks.n_rows, m.cost, models[0].cost)
                for k, m in enumerate(models, 1)
            ]
    schema = "k int, n_rows bigint, cost double, total_cost double"
    return create_local_df(df.sparkSession, rows, schema)


def build_sketch(column: str, seed: int) -> Fit[Sketch]:
    """Sample candidate centers, favoring rows far from earlier ones, and assign all rows to them."""
    candidates = None
    for pass_index in range(_SKETCH_PASSES):
        _, points = yield AggregationPass(
            partial(_sample_candidates, column, candidates, (seed, pass_index)),
            _merge_samples,
        )
        candidates = np.unique(
            points if candidates is None else np.vstack([candidates, points]), axis=0
        )
    sizes, residual_sums, *_ = yield AggregationPass(
        partial(_compute_cluster_stats, column, candidates), _merge_cluster_stats
    )
    nonempty = sizes > 0
    return Sketch(
        candidates[nonempty] + residual_sums[nonempty] / sizes[nonempty, None],
        sizes[nonempty].astype(float),
    )


def initialize_centers(sketch: Sketch, k: int, seed: int) -> np.ndarray:
    """Return the lowest-cost centers from several k-means++ runs on the sketch."""
    rng = np.random.default_rng((seed, k))
    runs = [_cluster_sketch(sketch, k, rng) for _ in range(_N_INIT)]
    return min(runs, key=lambda run: run[1])[0]


def lloyd(
    column: str, start: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> Fit[KMeansModel]:
    """Run Lloyd's algorithm from the initial centers in ``start`` until convergence.

    An empty cluster is reinitialized at the row farthest from its assigned center. While centers
    still move and no cluster is empty, a pass computes only counts and sums and skips the residuals.
    """
    next_centers, nearly_converged = start, False
    for remaining in reversed(range(max_iterations)):
        anchors = next_centers
        if remaining and not nearly_converged:
            sizes, sums = yield AggregationPass(
                partial(_cluster_counts_and_sums, column, anchors), columns=[column]
            )
            if sizes.all():
                next_centers = sums / sizes[:, None]
                max_shifts = np.abs(next_centers - anchors).max(axis=1)
                nearly_converged = (
                    max_shifts <= 1e-12 * np.abs(anchors).max(axis=1)
                ).all()
                if not nearly_converged:
                    continue
        stats = yield AggregationPass(
            partial(_compute_cluster_stats, column, anchors),
            _merge_cluster_stats,
            columns=[column],
        )
        sizes, residual_sums, cost, min_ids, (max_sq_dist, farthest_row) = stats
        shifts = residual_sums / np.maximum(sizes, 1)[:, None]
        centers = anchors + shifts
        next_centers = centers.copy()

        tolerance = 1e-12 * (np.abs(anchors).max(axis=1) + np.sqrt(cost / sizes.sum()))
        converged = (np.abs(shifts).max(axis=1) <= tolerance).all()
        if not sizes.all() and np.sqrt(max_sq_dist) > tolerance.min():
            next_centers[sizes.argmin()] = farthest_row
        elif converged:
            break
    order = np.lexsort((min_ids, -sizes))
    return KMeansModel(anchors[order], centers[order], sizes[order], float(cost))


def nearest_center(matrix: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest center. Duplicate centers resolve to the first."""
    unique_centers, first_indices = np.unique(centers, axis=0, return_index=True)
    origin = np.median(unique_centers, axis=0)
    unique_centers = unique_centers - origin
    half_sq_norms = np.sum(unique_centers * unique_centers, axis=1) / 2
    nearest = np.empty(len(matrix), int)
    for tile in row_tiles(len(matrix), max(unique_centers.shape)):
        nearest[tile] = (
            (matrix[tile] - origin) @ unique_centers.T - half_sq_norms
        ).argmax(axis=1)
    return first_indices[nearest]


def sum_by_cluster(matrix: np.ndarray, assignments: np.ndarray, k: int) -> np.ndarray:
    """Sum the rows assigned to each of ``k`` clusters."""
    flat_indices = assignments[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    return np.bincount(
        flat_indices.ravel(), matrix.ravel(), k * matrix.shape[1]
    ).reshape(k, -1)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _assign_clusters(
    anchors: np.ndarray, centers: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    assignments = nearest_center(matrix, anchors)
    return np.column_stack(
        [assignments, np.sqrt(_squared_norms(matrix - centers[assignments]))]
    )


def _cluster_counts_and_sums(column: str, centers: np.ndarray, block: Block) -> tuple:
    """Return the row count and vector sum for each cluster."""
    matrix = block[column]
    cluster_ids = np.arange(len(centers))[:, None]
    assignments = nearest_center(matrix, centers)
    tiles = row_tiles(len(matrix), max(centers.shape))
    sums = sum(
        (assignments[tile] == cluster_ids).astype(float) @ matrix[tile]
        for tile in tiles
    )
    return np.bincount(assignments, minlength=len(centers)), sums


def _compute_cluster_stats(column: str, centers: np.ndarray, block: Block) -> tuple:
    """Return per-cluster sizes, residual sums and minimum ids, plus total cost and farthest row."""
    matrix, k = block[column], len(centers)
    assignments = nearest_center(matrix, centers)
    residuals = matrix - centers[assignments]
    sq_dists = _squared_norms(residuals)
    min_ids = np.full(k, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, assignments, block["id"])
    farthest = sq_dists.max(), matrix[sq_dists.argmax()]
    sizes = np.bincount(assignments, minlength=k)
    return (
        sizes,
        sum_by_cluster(residuals, assignments, k),
        sq_dists.sum(),
        min_ids,
        farthest,
    )


def _merge_cluster_stats(left: tuple, right: tuple) -> tuple:
    sizes, residual_sums, costs, min_ids, farthest_candidates = zip(left, right)
    farthest = max(farthest_candidates, key=lambda candidate: candidate[0])
    return sum(sizes), sum(residual_sums), sum(costs), np.minimum(*min_ids), farthest


def _sample_candidates(
    column: str, drawn: np.ndarray | None, seed: Sequence[int], block: Block
) -> tuple:
    """Draw a weighted sample without replacement as a mergeable top-k (Efraimidis and Spirakis)."""
    matrix = block[column]
    weights = (
        1
        if drawn is None
        else _squared_norms(matrix - drawn[nearest_center(matrix, drawn)])
    )
    return _top_samples(weights / -np.log(uniform_per_id(block["id"], *seed)), matrix)


def _merge_samples(left: tuple, right: tuple) -> tuple:
    return _top_samples(*(np.concatenate(parts) for parts in zip(left, right)))


def _top_samples(priorities: np.ndarray, points: np.ndarray) -> tuple:
    top_indices = np.argsort(-priorities, kind="stable")[:_SAMPLES_PER_PASS]
    return priorities[top_indices], points[top_indices]


def _cluster_sketch(
    sketch: Sketch, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run weighted k-means++ and Lloyd's algorithm on the sketch; return the centers and cost."""
    points, weights = sketch
    centers = np.empty((k, points.shape[1]))
    sq_dists = np.full(len(points), np.inf)
    for index in range(k):
        sampling_weights = (
            weights * sq_dists if 0 < sq_dists.max() < np.inf else weights
        )
        centers[index] = points[
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        ]
        sq_dists = np.minimum(sq_dists, _squared_norms(points - centers[index]))
    assignments = None
    for _ in range(_SKETCH_ITERATIONS):
        previous = assignments
        assignments = nearest_center(points, centers)
        if np.array_equal(previous, assignments):
            break
        residual_sums = sum_by_cluster(
            (points - centers[assignments]) * weights[:, None], assignments, k
        )
        centers += (
            residual_sums / np.maximum(np.bincount(assignments, weights, k), 1)[:, None]
        )
    return centers, float(weights @ _squared_norms(points - centers[assignments]))
