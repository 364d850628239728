"""PCA and calendar-based cluster analysis of the 18 sensor columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.dates import calendar_parts
from fitloom.functions.vectors import assemble_vector
from fitloom.jobs import job
from fitloom.operators import cluster_scores
from fitloom.operators.cleaning import drop_non_finite
from fitloom.operators.reduction import PrincipalComponents
from fitloom.plans.energy.features import load_readings
from fitloom.session import create_local_df
from fitloom.sources.schemas import SENSOR_COLUMNS

GROUPINGS = ("hour", "weekday", "month")


@job
def sensor_pca_loadings(spark: SparkSession, source: str) -> DataFrame:
    """Compute sensor loadings and explained variance for the top six principal components."""
    readings = drop_non_finite(load_readings(spark, source), SENSOR_COLUMNS)
    pca = PrincipalComponents.fit(
        readings, assemble_vector(SENSOR_COLUMNS), k=6, keep_flat_axes=True
    )
    components = enumerate(zip(pca.axes.T.tolist(), pca.variances.tolist()), 1)
    rows = [
        (component, sensor, loading, variance, variance / pca.total_variance)
        for component, (loadings, variance) in components
        for sensor, loading in zip(SENSOR_COLUMNS, loadings)
        if pca.total_variance > 0
    ]
    schema = "component int, feature string, loading double, variance double, variance_share double"
    return create_local_df(spark, rows, schema)


@job
def cluster_centers(spark: SparkSession, source: str) -> DataFrame:
    """Compute the row count and sensor centroid for each hour, weekday and month."""
    per_sensor = F.explode(F.map_from_arrays(F.lit(list(SENSOR_COLUMNS)), "center"))
    centers = cluster_scores.cluster_centers(
        *_load_calendar_cluster_inputs(spark, source)
    )
    return centers.select(
        "clustering", "cluster", per_sensor.alias("feature", "center"), "n_rows"
    )


@job
def cluster_center_distances(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise distances between the sensor centroids of hours, weekdays or months."""
    centers = cluster_scores.cluster_centers(
        *_load_calendar_cluster_inputs(spark, source)
    )
    return cluster_scores.center_distances(centers)


@job
def cluster_quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score how well hours, weekdays and months separate the sensor readings."""
    quality = cluster_scores.cluster_quality(
        *_load_calendar_cluster_inputs(spark, source)
    )
    rows = [(name, len(sizes), *scores) for name, (sizes, *scores) in quality.items()]
    schema = (
        "clustering string, n_clusters int, size_stddev double, davies_bouldin double"
    )
    return create_local_df(spark, rows, schema)


def _load_calendar_cluster_inputs(spark: SparkSession, source: str) -> tuple:
    """Build the ``cluster_scores`` arguments from readings with a timestamp and all sensors."""
    readings = drop_non_finite(
        load_readings(spark, source), ["date_time", *SENSOR_COLUMNS]
    )
    date_parts = calendar_parts("date_time")
    group_cols = (date_parts[name].alias(name) for name in GROUPINGS)
    points = readings.select(
        assemble_vector(SENSOR_COLUMNS).alias("sensors"), *group_cols
    )
    return points, "sensors", len(SENSOR_COLUMNS), GROUPINGS
