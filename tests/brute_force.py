"""Unoptimized single-machine reference implementations of the models, from their definitions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def compute_distances(point, candidates, metric: str, power: float = 2) -> np.ndarray:
    if metric == "cosine":
        norm_products = np.linalg.norm(candidates, axis=1) * np.linalg.norm(point)
        similarities = (
            candidates @ point / np.where(norm_products == 0, 1, norm_products)
        )
        return np.round(1 - similarities, 9) + 0.0
    power = {"euclidean": 2, "manhattan": 1, "minkowski": power}[metric]
    return (np.abs(candidates - point) ** power).sum(axis=1) ** (1 / power)


def nearest(distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k smallest distances, breaking ties by lowest ID."""
    return np.lexsort((ids, distances))[:k]


def vote(distances, labels, weights: str, tolerance: float = 0.0) -> int | None:
    totals = defaultdict(float)
    for distance, label in zip(distances, labels):
        if weights == "uniform":
            totals[label] += 1
        else:
            totals[label] += distance == 0 if min(distances) == 0 else 1 / distance
    top_labels = (
        label for label in totals if totals[label] >= max(totals.values()) - tolerance
    )
    return min(top_labels, default=None)


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (signs.mean() + 1) / 2


def gradient_descent(
    design, target, learning_rate: float, max_iterations: int, tolerance: float = 0.0
):
    weights, costs = np.ones(design.shape[1]), []
    for _ in range(max_iterations):
        residuals = design @ weights - target
        costs.append(np.mean(residuals**2) / 2)
        weights = weights - learning_rate * design.T @ residuals / len(target)
        if len(costs) > 1 and abs(costs[-1] - costs[-2]) < tolerance:
            break
    return weights, costs


def rmse(design, target, weights) -> float:
    return float(np.sqrt(np.mean((design @ weights - target) ** 2)))


def with_intercept(matrix) -> np.ndarray:
    return np.column_stack([np.ones(len(matrix)), matrix])


def standardize(matrix, train_matrix) -> np.ndarray:
    has_variance = np.ptp(train_matrix, axis=0) > 0
    return (
        has_variance
        * (matrix - train_matrix.mean(axis=0))
        / np.where(has_variance, train_matrix.std(axis=0), 1)
    )


def probabilities(matrix, weights) -> np.ndarray:
    """Return the logistic regression probability for each row.

    Duplicate rows are scored once, since a matrix product may round them differently.
    """
    unique_rows, inverse_indices = np.unique(matrix, axis=0, return_inverse=True)
    return np.exp(-np.logaddexp(0, -with_intercept(unique_rows) @ weights))[
        inverse_indices
    ]


def fit_logistic_regression(matrix, labels, penalty: float) -> np.ndarray:
    """Minimize the summed log-loss plus ``penalty / 2`` times the squared feature weights (L2)."""
    design = with_intercept(matrix)
    ridge = np.diag([0.0] + [penalty] * matrix.shape[1])

    def objective(weights):
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + weights @ ridge @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = probabilities(matrix, weights)
        gradient = design.T @ (probs - labels) + ridge @ weights
        step = np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design + ridge, gradient
        )
        while objective(weights - step) > objective(weights) + 1e-9:
            step /= 2
        weights = weights - step
        if gradient @ step < 1e-16:
            break
    return weights


def davies_bouldin(matrix, clusters) -> float:
    groups = [matrix[clusters == cluster] for cluster in np.unique(clusters)]
    centers = [group.mean(axis=0) for group in groups]
    scatters = [
        np.linalg.norm(g - center, axis=1).mean() for g, center in zip(groups, centers)
    ]

    def compute_similarity(i: int, j: int) -> float:
        return (scatters[i] + scatters[j]) / np.linalg.norm(centers[i] - centers[j])

    indices = range(len(groups))
    return float(
        np.mean(
            [max(compute_similarity(i, j) for j in indices if j != i) for i in indices]
        )
    )
