"""Saving the tuned k-NN classifier with its preprocessing state, and scoring raw campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.vectors import select_elements
from fitloom.jobs import job
from fitloom.operators.cleaning import nullify_non_finite
from fitloom.operators.encoding import Levels
from fitloom.operators.sampling import filter_train_rows
from fitloom.plans.campaigns.features import (
    CAMPAIGN_ID,
    PLEDGE_COLUMNS,
    category_statistics,
    clean_campaigns,
    fill_missing_pledges,
    load_campaigns,
    with_campaign_features,
)
from fitloom.plans.campaigns.ingest import campaign_upsert
from fitloom.plans.campaigns.modelling import (
    CATEGORICAL_FEATURES,
    rounded,
    build_training_table,
    assemble_vectors,
)
from fitloom.plans.campaigns.neighbors import SEARCH, TUNED
from fitloom.session import materialize, create_local_df
from fitloom.sources.folders import Output, OutputFolder, open_output


def save_outcome_classifier(campaigns: DataFrame, model: OutputFolder) -> None:
    """Fit the classifier on raw campaigns and write all its artifacts to the ``model`` folder."""
    cleaned = clean_campaigns(campaigns)
    statistics = model.write("category_statistics", category_statistics(cleaned))
    features = with_campaign_features(cleaned, statistics)
    levels = Levels(features, CATEGORICAL_FEATURES)
    model.write("levels", levels.table)

    vectors, names = assemble_vectors(features, levels)
    points, selected_names = build_training_table(materialize(vectors), names)
    model.write(
        "train_points",
        filter_train_rows(points).select(CAMPAIGN_ID, "label", "rounded"),
    )
    setting = (
        TUNED.k,
        TUNED.metric,
        list(selected_names),
        [names.index(name) for name in selected_names],
    )
    schema = "k int, metric string, features array<string>, positions array<int>"
    model.write_report("setting", create_local_df(model.spark, [setting], schema))


def score_outcomes(campaigns: DataFrame, model: OutputFolder) -> DataFrame:
    """Add ``score`` and ``predicted`` to raw campaigns in any state, using only a saved model.

    The score is the fraction of nearest training neighbours that were unsuccessful. Both columns
    are null when a numeric feature is missing, for example for a category unseen in training.
    """
    setting = model.read("setting").first()
    imputed = fill_missing_pledges(nullify_non_finite(campaigns, PLEDGE_COLUMNS))
    features = with_campaign_features(imputed, model.read("category_statistics"))
    vectors, _ = assemble_vectors(
        features, Levels(model.read("levels"), CATEGORICAL_FEATURES)
    )
    query_vector = rounded(select_elements("vector", setting.positions)).alias(
        "rounded"
    )
    queries = materialize(vectors.select(CAMPAIGN_ID, query_vector))

    neighbors = SEARCH.nearest(
        queries, model.read("train_points"), setting.k, [setting.metric]
    )
    score = F.expr(
        "try_divide(size(filter(neighbors, n -> n.label = 1)), size(neighbors))"
    )
    predictions = neighbors.withColumns(
        {"score": score, "predicted": (score > 0.5).cast("int")}
    )
    return campaigns.join(
        predictions.select(CAMPAIGN_ID, "score", "predicted"), CAMPAIGN_ID, "left"
    )


@job
def campaign_outcome_scoring(
    spark: SparkSession, source: str, output: Output = None, model: str | None = None
) -> DataFrame:
    """Predict the outcome of stored, updated and new campaigns with a saved classifier.

    If no ``model`` path is given, a classifier is fitted on the stored campaigns and saved.
    """
    folder = open_output(spark, output)
    model_folder = OutputFolder(spark, model) if model else folder.subfolder("model")
    if not model:
        save_outcome_classifier(load_campaigns(spark, source), model_folder)
    scored = score_outcomes(campaign_upsert(spark, source, folder), model_folder)
    return folder.write(
        "predictions", scored.select(CAMPAIGN_ID, "origin", "score", "predicted")
    )
