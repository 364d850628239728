"""Shared helpers for the nearest-neighbour studies in both domains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.neighbors import NeighborSearch, NeighborSetting, classify
from fitloom.operators.sampling import filter_train_rows
from fitloom.operators.tuning import CANDIDATE, validation_curve
from fitloom.plans.reports import write_classifier_reports
from fitloom.sources.folders import OutputFolder


def run_neighbor_study(
    search: NeighborSearch,
    df: DataFrame,
    models: Mapping[str, NeighborSetting],
    folder: OutputFolder,
) -> DataFrame:
    """Classify all rows against the training set, with one column per model, and write reports."""
    classified = classify(search, df, filter_train_rows(df), list(models.values()))
    group_cols = [name for name in df.columns if name != search.vector_col]
    prediction_cols = (
        F.max(F.when(F.col(CANDIDATE) == index, F.col("predicted"))).alias(name)
        for index, name in enumerate(models)
    )
    predictions = folder.write(
        "predictions", classified.groupBy(*group_cols).agg(*prediction_cols)
    )
    unpivoted = predictions.unpivot(
        ["split", "label"], list(models), "model", "predicted"
    )
    write_classifier_reports(folder, unpivoted, "model")
    return predictions


def neighbor_validation_curve(
    search: NeighborSearch,
    df: DataFrame,
    settings: Sequence[NeighborSetting],
    tie_margin: float = 0.0,
) -> DataFrame:
    """Compute error rate and AUC per setting and split, excluding rows with no neighbours."""
    predictions = classify(search, df, filter_train_rows(df), settings, tie_margin)
    curve = validation_curve(
        predictions.dropna(subset=["predicted"]), [s._asdict() for s in settings]
    )
    return curve.select(
        "weights", "metric", "k", "split", "n_rows", "error_rate", "auc"
    )
