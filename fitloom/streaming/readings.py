"""Streaming jobs for energy readings: features, spike scores and running correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import threshold_label
from fitloom.jobs import job
from fitloom.operators.correlation import target_correlation
from fitloom.operators.logistic import LogisticModel
from fitloom.plans.energy.alerts import ALERT_MODEL, fit_alerts
from fitloom.plans.energy.features import (
    TIME_OF_DAY_VOCABULARY,
    DERIVED_COLUMNS,
    READING_ID,
    READINGS_TABLE,
    load_readings,
    with_calendar_features,
    with_one_hot_features,
)
from fitloom.plans.energy.ingest import parse_energy_lines
from fitloom.plans.energy.spikes import SPIKE_THRESHOLD_WH
from fitloom.sources.csv import OK
from fitloom.sources.folders import Output, open_output
from fitloom.sources.keyed_table import KeyedTable
from fitloom.sources.schemas import PREDICTORS, TARGET
from fitloom.sources.tables import stream_table
from fitloom.streaming.runner import append_to_table, for_each_batch

_CORRELATIONS_SCHEMA = {
    "site_id": "bigint",
    "feature": "string",
    "n": "bigint",
    "r": "double",
}

# Correlations below this magnitude are reported as 0, as their digits depend on arrival order.
_CORRELATION_EPSILON = 1e-6


@job
def stream_energy_features(
    spark: SparkSession, source: str, output: Output = None, interval: str | None = None
) -> DataFrame:
    """Append the calendar features and spike label of each incoming reading to a table."""
    readings = with_calendar_features(
        stream_table(spark, source, READINGS_TABLE), TIME_OF_DAY_VOCABULARY
    )
    label = threshold_label(TARGET, SPIKE_THRESHOLD_WH).alias("spike_alert")
    features = readings.select(
        READING_ID, "home_id", "date_time", *DERIVED_COLUMNS, label
    )
    return append_to_table(
        features, open_output(spark, output), "reading_features", interval
    )


@job
def stream_spike_scoring(
    spark: SparkSession, source: str, output: Output = None, interval: str | None = None
) -> DataFrame:
    """Score incoming CSV readings with the saved spike model and quarantine invalid lines.

    The model is fitted on the stored readings during the first run and is never retrained.
    Output is partitioned by status: ``ok`` holds the scores, and the other partitions hold the
    quarantined raw text. A single commit covers both, so each line is written exactly once.
    """
    folder = open_output(spark, output)
    if not folder.is_finished("logistic_model"):
        readings = with_one_hot_features(load_readings(spark, source))
        _, (fitted_model,) = fit_alerts(readings, [ALERT_MODEL])
        folder.write_report("logistic_model", fitted_model.to_frame(spark))
    model = LogisticModel.from_frame(folder.read("logistic_model"))

    lines = parse_energy_lines(stream_table(spark, source, "energy_csv_lines"))
    is_ok = F.col("status") == OK
    score_columns = ["line_id", "date_time", "probability", "alert"]
    scored_df = (
        with_one_hot_features(lines)
        .withColumn("probability", model.probability())
        .withColumn("alert", F.col("probability") > 0.5)
        .withColumn("line_text", F.when(~is_ok, F.col("line_text")))
        .select(*score_columns, "file_name", "line_text", "status")
    )
    output_df = append_to_table(scored_df, folder, "scored_lines", interval, "status")
    return output_df.filter(is_ok).select(*score_columns)


@job
def stream_target_correlation(
    spark: SparkSession, source: str, output: Output = None, interval: str | None = None
) -> DataFrame:
    """Maintain the running correlation between each measurement and appliance use, per site.

    Streaming state holds only a few running moments per site and measurement, regardless of how
    long the query runs.
    """
    folder = open_output(spark, output)
    table = KeyedTable(
        folder.subfolder("correlations"), _CORRELATIONS_SCHEMA, ["site_id", "feature"]
    )
    readings = stream_table(spark, source, READINGS_TABLE)
    correlations = target_correlation(readings, PREDICTORS, TARGET, by=["site_id"])
    r = F.when(F.abs("r") < _CORRELATION_EPSILON, 0.0).otherwise(F.col("r"))
    for_each_batch(correlations.withColumn("r", r), folder, table.upsert, interval)
    return table.read()
