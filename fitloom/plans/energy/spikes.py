"""Consumption spikes: labelling, train/test splits and univariate feature screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numeric import is_above, is_finite, threshold_label
from fitloom.functions.vectors import one_hot_label, vector_to_columns
from fitloom.jobs import job
from fitloom.operators.cleaning import drop_non_finite
from fitloom.operators.metrics import approximate_auc, roc_auc
from fitloom.operators.sampling import filter_train_rows, train_test_split
from fitloom.operators.scaling import Standardizer
from fitloom.plans.energy.features import (
    READING_ID,
    SCREENED_FEATURES,
    load_features,
    load_readings,
)
from fitloom.session import materialize, ensure_parallelism
from fitloom.sources.folders import Output, open_output
from fitloom.sources.schemas import PREDICTORS, TARGET

# Appliance consumption in Wh above which a reading is labelled as a spike or as an alert.
SPIKE_THRESHOLD_WH = 120
ALERT_THRESHOLD_WH = 150

POINT_FEATURES = tuple(sorted(SCREENED_FEATURES))


def with_spike_label(readings: DataFrame, threshold: float) -> DataFrame:
    """Filter to positive, finite consumption and add ``label``, which is 1 above ``threshold``."""
    valid_df = readings.filter(is_above(TARGET, 0))
    return valid_df.withColumn("label", threshold_label(TARGET, threshold))


def split_alert_data(readings: DataFrame) -> DataFrame:
    """Return complete readings with an alert label and a stratified 77.5/22.5 train/test split."""
    complete = drop_non_finite(readings, ["date_time", *PREDICTORS])
    labelled = with_spike_label(complete, ALERT_THRESHOLD_WH)
    return train_test_split(
        labelled, READING_ID, test_size=0.225, seed=108, stratify="label"
    )


def split_spike_data(readings: DataFrame) -> tuple[DataFrame, Standardizer]:
    """Return labelled readings split 70/30, and a scaler fitted on the training set.

    Readings with a missing or non-finite screened feature are dropped.
    """
    labelled = with_spike_label(
        drop_non_finite(readings, SCREENED_FEATURES), SPIKE_THRESHOLD_WH
    )
    split_df = train_test_split(labelled, READING_ID, test_size=0.3, seed=121)
    return split_df, Standardizer.fit(filter_train_rows(split_df), POINT_FEATURES)


def build_spike_points(spark: SparkSession, source: str) -> DataFrame:
    """Build the classifier input: split, label and standardised feature vector (``point``)."""
    split_df, scaler = split_spike_data(load_features(spark, source))
    points = split_df.select(
        READING_ID, "home_id", "split", "label", scaler.vector().alias("point")
    )
    return ensure_parallelism(points, READING_ID)


def load_spike_points(spark: SparkSession, source: str) -> DataFrame:
    """Build and materialize the classifier input for jobs that make multiple passes over it."""
    return materialize(build_spike_points(spark, source))


@job
def spike_training_table(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Build the labelled, split and standardised spike table, and report row counts per label."""
    split_df, scaler = split_spike_data(load_features(spark, source))
    label_counts = (
        split_df.groupBy("label").count().withColumnRenamed("count", "n_rows")
    )
    open_output(spark, output).write_report("label_counts", label_counts)
    targets = vector_to_columns("targets", ["target_0", "target_1"])
    return (
        scaler.transform(split_df)
        .withColumn("targets", one_hot_label("label", classes=2))
        .select(READING_ID, "home_id", "split", "label", *targets, *SCREENED_FEATURES)
    )


@job
def spike_stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Label readings by the alert threshold and assign a stratified train/test split."""
    return split_alert_data(load_readings(spark, source)).select(
        READING_ID, "label", "split"
    )


@job
def spike_auc_by_site(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact per-site AUC of the laundry room temperature as a spike predictor."""
    readings = with_spike_label(
        load_readings(spark, source), SPIKE_THRESHOLD_WH
    ).filter(is_finite("t3"))
    return roc_auc(readings, score="t3", by=["site_id"])


@job
def spike_auc_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute the approximate AUC of each of the 27 measurements as a spike predictor."""
    readings = with_spike_label(load_readings(spark, source), SPIKE_THRESHOLD_WH)
    return approximate_auc(readings, PREDICTORS)
