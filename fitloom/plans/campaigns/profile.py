"""Campaign data profiling and evaluation of rule-based outcome baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import finite_or_null
from fitloom.functions.values import flag
from fitloom.jobs import job
from fitloom.operators.cluster_scores import label_share
from fitloom.operators.metrics import confusion_matrix, roc_curve
from fitloom.operators.profiling import approximate_distinct, value_counts
from fitloom.plans.campaigns.features import (
    clean_campaigns,
    load_campaigns,
    outcome_label,
)

LOW_BACKER_THRESHOLD = 25


@job
def campaign_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count and rank the values of the categorical campaign columns."""
    columns = ["state", "main_category", "category", "currency", "country"]
    return value_counts(load_campaigns(spark, source), columns)


@job
def category_distinct_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate distinct counts of names, goals and launch days per main category."""
    distinct_exprs = {
        "distinct_names": F.col("name"),
        "distinct_goals": finite_or_null("goal"),
        "distinct_days": F.to_date("launched"),
    }
    campaigns = load_campaigns(spark, source).dropna(subset=["main_category"])
    estimates = approximate_distinct(campaigns, distinct_exprs, by=["main_category"])
    return estimates.withColumnRenamed("n_rows", "n_campaigns")


@job
def cluster_label_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of unsuccessful campaigns by category, country and currency."""
    group_cols = ["main_category", "category", "country", "currency"]
    return label_share(_load_labelled_campaigns(spark, source), group_cols)


@job
def outcome_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute a confusion matrix per main category, predicting failure from a low backer count."""
    campaigns = _load_labelled_campaigns(spark, source).dropna(
        subset=["main_category", "backers"]
    )
    predictions = campaigns.withColumn(
        "predicted", flag(F.col("backers") < LOW_BACKER_THRESHOLD)
    )
    return confusion_matrix(predictions, by=["main_category"])


@job
def outcome_roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full ROC curve and AUC using goal per backer as the failure score."""
    campaigns = _load_labelled_campaigns(spark, source).filter(F.col("backers") >= 0)
    return roc_curve(
        campaigns.withColumn("score", F.try_divide("goal", F.col("backers") + 1.0))
    )


def _load_labelled_campaigns(spark: SparkSession, source: str) -> DataFrame:
    return clean_campaigns(load_campaigns(spark, source)).withColumn(
        "label", outcome_label()
    )
