"""k-nearest neighbors (k-NN) classification.

For each metric, a single search at the largest k is reused for every k and weighting scheme.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.values import map_values
from fitloom.operators.neighbors.search import NeighborSearch
from fitloom.operators.tuning import CANDIDATE

WEIGHTINGS = ("uniform", "distance")

# Sentinel label for a missing neighbor. Using the int32 maximum means it never wins a tie-break.
_NO_CLASS = np.int32(np.iinfo(np.int32).max)


class NeighborSetting(NamedTuple):
    """k-NN hyperparameters. The ``k`` neighbors vote with uniform or inverse-distance weights.

    With distance weights, neighbors at distance 0 override all others. If there are fewer than ``k``
    candidates, all of them vote. Ties resolve to the lowest class label.
    """

    k: int = 5
    weights: str = "uniform"
    metric: str = "euclidean"


def classify(
    search: NeighborSearch,
    queries_df: DataFrame,
    candidates_df: DataFrame,
    settings: Sequence[NeighborSetting],
    tie_margin: float = 0.0,
) -> DataFrame:
    """Return one row per query and setting, with ``candidate``, ``predicted`` and ``nearest_id``.

    Vote totals within ``tie_margin`` count as tied. Queries without neighbors get null results.
    """
    unknown = {setting.weights for setting in settings} - set(WEIGHTINGS)
    if unknown:
        raise ValueError(
            f"unknown weights {sorted(unknown)}; choose from {', '.join(WEIGHTINGS)}"
        )
    vote_configs = sorted({(setting.k, setting.weights) for setting in settings})
    structs_by_metric: dict[str, list[Column]] = {}
    for index, (k, weights, metric) in enumerate(settings):
        fields_sql = f"{index} AS {CANDIDATE}, _votes[{vote_configs.index((k, weights))}] AS predicted"
        structs_by_metric.setdefault(search.same_as(metric), []).append(
            F.expr(f"struct({fields_sql})")
        )
    arrays_by_metric = {
        metric: F.array(*structs) for metric, structs in structs_by_metric.items()
    }
    return (
        search.nearest(
            queries_df,
            candidates_df,
            max(k for k, _ in vote_configs),
            list(structs_by_metric),
        )
        .withColumn("_votes", _predict_by_vote("neighbors", vote_configs, tie_margin))
        .select(
            *(name for name in queries_df.columns if name != search.vector_col),
            F.inline(map_values("metric", arrays_by_metric)),
            F.get("neighbors", 0)["id"].alias("nearest_id"),
        )
    )


def classify_out_of_fold(
    search: NeighborSearch,
    df: DataFrame,
    fold_col: str,
    n_folds: int,
    settings: Sequence[NeighborSetting],
    tie_margin: float = 0.0,
) -> DataFrame:
    """Classify each row using neighbors from the other folds, with one search for all folds."""
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(n_folds))), F.col(fold_col))
    )
    fold_search = replace(search, by=[*search.by, fold_col])
    return classify(
        fold_search, df, df.withColumn(fold_col, other_folds), settings, tie_margin
    )


def _predict_by_vote(
    neighbors_col: str, vote_configs: Sequence[tuple[int, str]], tie_margin: float
) -> Column:
    """Return the predicted class for each (k, weighting) pair, or null if there are no neighbors."""
    max_k = max(k for k, _ in vote_configs)

    def predict_batch(neighbor_lists: pa.Array) -> pa.Array:
        valid_mask = (
            np.arange(max_k) < np.diff(neighbor_lists.offsets.to_numpy())[:, None]
        )
        distances = np.full(valid_mask.shape, np.inf)
        labels = np.full(valid_mask.shape, _NO_CLASS)
        distances[valid_mask] = neighbor_lists.flatten().field("distance").to_numpy()
        labels[valid_mask] = neighbor_lists.flatten().field("label").to_numpy()
        with np.errstate(divide="ignore"):
            distance_weights = np.where(
                distances[:, :1] == 0, distances == 0, 1 / distances
            )
        weights = {"uniform": valid_mask, "distance": distance_weights}
        weightings = {weighting for _, weighting in vote_configs}
        winners = {
            name: _cumulative_vote_winners(labels, weights[name], tie_margin)
            for name in weightings
        }
        predictions = np.column_stack(
            [winners[weighting][k - 1] for k, weighting in vote_configs]
        ).ravel()
        offsets = np.arange(len(neighbor_lists) + 1, dtype=np.int32) * len(vote_configs)
        return pa.ListArray.from_arrays(
            offsets, pa.array(predictions, mask=predictions == _NO_CLASS)
        )

    return F.arrow_udf(predict_batch, "array<int>")(neighbors_col)


def _cumulative_vote_winners(
    labels: np.ndarray, weights: np.ndarray, tie_margin: float
) -> list[np.ndarray]:
    """Return each query's winning class among its k nearest neighbors, for k = 1, 2, and so on."""
    # Each neighbor's entry holds the cumulative vote weight of its class.
    vote_totals, winners = np.zeros(labels.shape), []
    for k, (label, weight) in enumerate(zip(labels.T, weights.T), 1):
        vote_totals += (labels == label[:, None]) * weight[:, None]
        is_top_class = (
            vote_totals[:, :k] >= vote_totals.max(axis=1, keepdims=True) - tie_margin
        )
        winners.append(np.where(is_top_class, labels[:, :k], _NO_CLASS).min(axis=1))
    return winners
