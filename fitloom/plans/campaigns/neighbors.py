"""Campaign outcome classification with k-nearest neighbours (k-NN)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.operators.metrics import accuracy
from fitloom.operators.neighbors import (
    NeighborSearch,
    NeighborSetting,
    classify_out_of_fold,
    one_row_per_neighbor,
)
from fitloom.operators.sampling import filter_test_rows, filter_train_rows
from fitloom.operators.tuning import (
    CANDIDATE,
    cross_validation_search,
    build_param_grid,
)
from fitloom.plans.campaigns.features import CAMPAIGN_ID
from fitloom.plans.campaigns.modelling import (
    DECIMALS,
    load_training_table,
    with_stratified_folds,
)
from fitloom.plans.neighbor_studies import neighbor_validation_curve, run_neighbor_study
from fitloom.session import materialize
from fitloom.sources.folders import Output, open_output

SEARCH = NeighborSearch(
    CAMPAIGN_ID, "rounded", "label", grid_decimals=DECIMALS, round_decimals=9
)

# With rounded features, differences in vote totals below this are floating-point error.
TIE_TOLERANCE = 1e-9

BASELINE = NeighborSetting(k=5)
TUNED = NeighborSetting(k=20, metric="manhattan")


def load_points(spark: SparkSession, source: str) -> DataFrame:
    """Load each campaign's split, label and rounded, unscaled features."""
    return materialize(load_training_table(spark, source).rows.drop("scaled"))


@job
def campaign_nearest_neighbors(spark: SparkSession, source: str) -> DataFrame:
    """Find each test campaign's five exact nearest training neighbours under two metrics."""
    points = load_points(spark, source)
    queries = filter_test_rows(points).select(CAMPAIGN_ID, "rounded")
    neighbors = SEARCH.nearest(
        queries, filter_train_rows(points), k=5, metrics=["euclidean", "manhattan"]
    )
    return one_row_per_neighbor(neighbors.select("metric", CAMPAIGN_ID, "neighbors"))


@job
def campaign_knn_study(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Predict outcomes with baseline and tuned k-NN classifiers and write their reports."""
    models = {"baseline": BASELINE, "tuned": TUNED}
    return run_neighbor_study(
        SEARCH, load_points(spark, source), models, open_output(spark, output)
    )


@job
def campaign_knn_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute k-NN validation curves (train and test error) over k, weighting and metric."""
    settings = [NeighborSetting(k) for k in range(1, 21)]
    settings += [
        NeighborSetting(3, "distance", m) for m in ("euclidean", "manhattan", "cosine")
    ]
    return neighbor_validation_curve(
        SEARCH, load_points(spark, source), settings, TIE_TOLERANCE
    )


@job
def campaign_knn_grid_search(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Tune metric, k and weighting by 3-fold cross-validation; refit and save the best model.

    A fitted k-NN model consists of its hyperparameters and all training points.
    """
    grid = build_param_grid(
        metric=("minkowski", "euclidean", "manhattan"),
        k=(3, 6, 9, 12, 15, 18, 20),
        weights=("uniform", "distance"),
    )
    settings = [NeighborSetting(**params) for params in grid]
    n_folds = 3
    train = filter_train_rows(load_points(spark, source)).drop("split")
    cv_df = materialize(with_stratified_folds(train, fold=n_folds))
    predictions = classify_out_of_fold(
        SEARCH, cv_df, "fold", n_folds, settings, TIE_TOLERANCE
    )
    fold_scores = accuracy(predictions, by=[CANDIDATE, "fold"])
    scores, best_index = cross_validation_search(
        fold_scores, grid, n_folds, decimals=12
    )
    if best_index is not None:
        folder = open_output(spark, output)
        folder.write_report(
            "best_setting", scores.filter("is_best").select(*grid[best_index])
        )
        folder.write("train_points", train)
    return scores.drop("n_rows", "fold_accuracies")
