"""Candidate evaluation and selection for hyperparameter searches.

Every model family fits all of its candidates together and reports them in one long-format table,
where ``candidate`` is an index into the parameter grid. The functions here score those tables for
any model family and add the parameter values to the results.
"""

from __future__ import annotations

import itertools
import statistics
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.metrics import classification_metrics, roc_auc
from fitloom.operators.sampling import TEST, TRAIN
from fitloom.session import create_local_df

CANDIDATE = "candidate"

ParamGrid = Sequence[Mapping[str, object]]


class SearchResult(NamedTuple):
    """One row of scores per candidate, and the best candidate's index if any was scored."""

    scores: DataFrame
    best: int | None


def build_param_grid(**values: Sequence) -> list[dict]:
    """Return every combination of the given values; the last parameter varies fastest."""
    return [
        dict(zip(values, combination))
        for combination in itertools.product(*values.values())
    ]


def with_param_columns(df: DataFrame, param_grid: ParamGrid) -> DataFrame:
    """Replace ``candidate`` with leading columns that hold its parameter values."""
    param_cols = (
        F.get(F.lit([params[name] for params in param_grid]), CANDIDATE).alias(name)
        for name in param_grid[0]
    )
    return df.select(*param_cols, *(name for name in df.columns if name != CANDIDATE))


def validation_curve(predictions: DataFrame, param_grid: ParamGrid) -> DataFrame:
    """Compute counts, error rate and AUC of ``predicted`` classes per candidate and ``split``."""
    return with_param_columns(
        classification_metrics(predictions, by=[CANDIDATE, "split"]), param_grid
    )


def holdout_search(predictions: DataFrame, param_grid: ParamGrid) -> SearchResult:
    """Compute ``train_auc`` and ``test_auc`` from ``score`` for each candidate.

    The first candidate with the highest test AUC is selected as best.
    """
    auc_rows = roc_auc(predictions, by=[CANDIDATE, "split"]).collect()
    auc = {(row[CANDIDATE], row.split): row.auc for row in auc_rows}
    rows = [
        (i, auc.get((i, TRAIN)), auc.get((i, TEST))) for i in range(len(param_grid))
    ]
    best = _select_best_candidate(
        {candidate: test_auc for candidate, _, test_auc in rows}
    )
    return _build_search_result(
        predictions, rows, "train_auc double, test_auc double", param_grid, best
    )


def cross_validation_search(
    fold_scores: DataFrame,
    param_grid: ParamGrid,
    n_folds: int,
    decimals: int | None = None,
) -> SearchResult:
    """Aggregate each candidate's held-out ``accuracy`` and ``n_rows`` across folds.

    The first candidate with the highest mean accuracy, rounded to ``decimals`` if given, is
    selected as best. A candidate is reported only if all of its folds have rows.
    """
    rows_by_candidate = defaultdict(list)
    for row in sorted(
        fold_scores.select(CANDIDATE, "fold", "n_rows", "accuracy").collect()
    ):
        if row.accuracy is not None:
            rows_by_candidate[row[CANDIDATE]].append(row)
    rows, means = [], {}
    for candidate, fold_rows in rows_by_candidate.items():
        if len(fold_rows) == n_folds:
            accuracies = [row.accuracy for row in fold_rows]
            mean = statistics.fmean(accuracies)
            n_rows = sum(row.n_rows for row in fold_rows)
            means[candidate] = mean if decimals is None else round(mean, decimals)
            rows.append(
                (candidate, n_rows, accuracies, mean, statistics.pstdev(accuracies))
            )
    schema = "n_rows bigint, fold_accuracies array<double>, mean_accuracy double, std_accuracy double"
    return _build_search_result(
        fold_scores, rows, schema, param_grid, _select_best_candidate(means)
    )


def _select_best_candidate(scores: Mapping[int, float | None]) -> int | None:
    scored_candidates = [
        candidate for candidate in sorted(scores) if scores[candidate] is not None
    ]
    return max(scored_candidates, key=scores.get, default=None)


def _build_search_result(
    df: DataFrame,
    rows: Sequence[tuple],
    schema: str,
    param_grid: ParamGrid,
    best: int | None,
) -> SearchResult:
    flagged_rows = [(*row, row[0] == best) for row in rows]
    scores_df = create_local_df(
        df.sparkSession, flagged_rows, f"{CANDIDATE} int, {schema}, is_best boolean"
    )
    return SearchResult(with_param_columns(scores_df, param_grid), best)
