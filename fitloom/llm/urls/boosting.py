"""Gradient-boosted trees with log loss, fitted on count-weighted examples and scored in SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fitloom.functions.sql_text import double


@dataclass(frozen=True)
class BoostingSetting:
    """Hyperparameters for ensemble size, learning rate and regularization."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.3
    l2: float = 1.0
    min_gain: float = 1.0
    bins: int = 64


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows with ``feature <= threshold`` to ``low``, else ``high``.

    Each child is either another split or a leaf value.
    """

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble that predicts log odds as a base score plus one leaf value per tree."""

    base: float
    trees: tuple[Split | float, ...]

    def log_odds_sql(self, features: str) -> str:
        """Return a SQL expression that computes log odds from the array column ``features``."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return double(node)
            condition = f"{features}[{node.feature}] <= {double(node.threshold)}"
            return f"if({condition}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

        # One long sum would compile to a method too large for the JVM to optimise.
        leaves = ", ".join(map(node_to_sql, (self.base, *self.trees)))
        return f"aggregate(array({leaves}), 0D, (total, leaf) -> total + leaf)"


def fit_ensemble(
    features: np.ndarray,
    counts: np.ndarray,
    positives: np.ndarray,
    setting: BoostingSetting,
) -> Ensemble:
    """Fit an ensemble using Newton boosting.

    Each row represents ``counts`` examples, of which ``positives`` have a positive label.
    """
    base_score = float(
        np.log((positives.sum() + 0.5) / ((counts - positives).sum() + 0.5))
    )
    if not len(features):
        return Ensemble(base_score, ())
    builder = _TreeBuilder(features, setting)
    log_odds = np.full(len(features), base_score)
    trees = []
    for _ in range(setting.trees):
        probs = 1 / (1 + np.exp(-log_odds))
        grad_hess = np.stack([counts * probs - positives, counts * probs * (1 - probs)])
        trees.append(
            builder.grow(np.arange(len(features)), grad_hess, log_odds, setting.depth)
        )
    return Ensemble(base_score, tuple(trees))


class _TreeBuilder:
    """Builds trees from gradient and Hessian histograms over binned features."""

    def __init__(self, features: np.ndarray, setting: BoostingSetting):
        self.setting = setting
        self.thresholds = [
            _candidate_thresholds(values, setting.bins) for values in features.T
        ]
        self.binned = np.stack(list(map(np.searchsorted, self.thresholds, features.T)))

    def grow(
        self, rows: np.ndarray, grad_hess: np.ndarray, log_odds: np.ndarray, depth: int
    ) -> Split | float:
        """Build a subtree for ``rows`` and add its leaf values to their ``log_odds`` in place."""
        gains = self._gains(rows, grad_hess) if depth else np.zeros(1)
        if gains.max() <= self.setting.min_gain:
            gradient, hessian = grad_hess[:, rows].sum(axis=1)
            leaf_value = float(
                -self.setting.rate * gradient / (hessian + self.setting.l2)
            )
            log_odds[rows] += leaf_value
            return leaf_value
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        is_low = self.binned[feature, rows] <= split_bin
        low, high = (
            self.grow(rows[s], grad_hess, log_odds, depth - 1)
            for s in (is_low, ~is_low)
        )
        return Split(
            int(feature), float(self.thresholds[feature][split_bin]), low, high
        )

    def _gains(self, rows: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Compute the loss reduction from splitting after each bin of each feature."""
        binned = self.binned[:, rows]
        n_bins = self.setting.bins
        histograms = [
            [np.bincount(bin_ids, weights, n_bins) for bin_ids in binned]
            for weights in grad_hess[:, rows]
        ]
        low = np.cumsum(histograms, axis=2)
        total = low[:, :, -1:]

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.setting.l2) / 2

        return score_node(low) + score_node(total - low) - score_node(total)


def _candidate_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values, or between quantiles if there are too many."""
    points = np.unique(values)
    if len(points) > max_bins:
        points = np.unique(
            np.quantile(values, np.linspace(0, 1, max_bins), method="nearest")
        )
    return (points[:-1] + points[1:]) / 2
