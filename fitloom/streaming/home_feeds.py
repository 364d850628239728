"""Streaming jobs for sensor messages and meter logs from newly instrumented homes.

Either feed can deliver duplicates or corrections arbitrarily late, so a watermark could never
safely evict streaming state. State is stored in tables instead, and each batch reads only the days
it affects. A batch writes its results before updating the state table, so a replay after a restart
sees the same state as the first attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import safe_divide
from fitloom.jobs import job
from fitloom.plans.energy.assembly import (
    PERIOD_KEY,
    build_hourly_weather_lookup,
    assign_log_periods,
    assign_message_periods,
    with_weather,
)
from fitloom.plans.energy.spikes import ALERT_THRESHOLD_WH
from fitloom.session import RowLimitExceededError, collect_bounded, materialize
from fitloom.sources.folders import Output, open_output
from fitloom.sources.keyed_table import KeyedTable
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.runner import for_each_batch

_VALUE_COLUMNS = ("temperature", "humidity")
_NODE_KEY = ("home_id", "node", "period_start")
_TOTALS_SCHEMA = {
    "n_messages": "bigint",
    "temperature_sum": "double",
    "temperature_count": "bigint",
    "humidity_sum": "double",
    "humidity_count": "bigint",
}
_PERIOD_SCHEMA = {"home_id": "bigint", "period_start": "timestamp_ntz", "day": "int"}
_NODE_PERIOD_SCHEMA = {**_PERIOD_SCHEMA, "node": "int", **_TOTALS_SCHEMA}
_MESSAGE_SCHEMA = {"message_id": "bigint", "day": "int"}
_LOG_SCHEMA = {**_PERIOD_SCHEMA, "log_id": "bigint", "appliances": "double"}
_ALERT_SCHEMA = {**_LOG_SCHEMA, "t_out": "double"}

# A batch with more distinct days than this, such as a backfill, scans the full history.
_MAX_IN_FILTER_DAYS = 1_000


@job
def stream_sensor_means(
    spark: SparkSession, source: str, output: Output = None, interval: str | None = None
) -> DataFrame:
    """Deduplicate incoming sensor messages and average them over 10-minute periods."""
    folder = open_output(spark, output)
    totals_table = KeyedTable(
        folder.subfolder("sensor_periods"),
        _NODE_PERIOD_SCHEMA,
        _NODE_KEY,
        sort_by="day",
    )
    seen_table = KeyedTable(
        folder.subfolder("seen_messages"),
        _MESSAGE_SCHEMA,
        ["message_id"],
        sort_by="day",
    )

    def aggregate_messages(batch_df: DataFrame, batch_id: int) -> None:
        messages = materialize(_with_day(assign_message_periods(batch_df)))
        day_filter = _build_day_filter(messages)
        duplicates = seen_table.read_matching(messages, day_filter)
        new_messages = materialize(messages.join(duplicates, "message_id", "left_anti"))
        totals_table.upsert(
            _add_to_totals(
                totals_table.read_matching(new_messages, day_filter), new_messages
            ),
            batch_id,
        )
        seen_table.upsert(new_messages, batch_id)

    for_each_batch(
        stream_table(spark, source, "sensor_messages"),
        folder,
        aggregate_messages,
        interval,
    )
    means = (
        safe_divide(f"{name}_sum", f"{name}_count").alias(name)
        for name in _VALUE_COLUMNS
    )
    return totals_table.read().select(*_NODE_KEY, "n_messages", *means)


@job
def stream_meter_spike_alerts(
    spark: SparkSession, source: str, output: Output = None, interval: str | None = None
) -> DataFrame:
    """Maintain current spike alerts enriched with weather. A corrected log can retract an alert."""
    folder = open_output(spark, output)
    alert_table = KeyedTable(
        folder.subfolder("alerts"), _ALERT_SCHEMA, PERIOD_KEY, sort_by="day"
    )
    log_table = KeyedTable(
        folder.subfolder("latest_logs"), _LOG_SCHEMA, PERIOD_KEY, sort_by="day"
    )
    weather = build_hourly_weather_lookup(
        read_table(spark, source, "weather_reports"), ["t_out"]
    )
    is_spike = (F.col("appliances") > ALERT_THRESHOLD_WH).eqNullSafe(True)
    was_spike = F.col("previous.appliances") > ALERT_THRESHOLD_WH

    def apply_logs(batch_df: DataFrame, batch_id: int) -> None:
        logs = _with_day(assign_log_periods(batch_df))
        newer_logs = materialize(
            log_table.newer_rows(
                logs, ["log_id"], ["appliances"], _build_day_filter(logs)
            )
        )
        alert_changes = with_weather(newer_logs.filter(is_spike | was_spike), weather)
        alert_table.upsert(alert_changes, batch_id, withdraw=~is_spike)
        log_table.upsert(newer_logs, batch_id)

    for_each_batch(
        stream_table(spark, source, "meter_logs"), folder, apply_logs, interval
    )
    return alert_table.read().drop("day")


def _add_to_totals(totals: DataFrame, messages: DataFrame) -> DataFrame:
    increments = {"n_messages": F.lit(1)}
    for name in _VALUE_COLUMNS:
        increments |= {
            f"{name}_sum": F.col(name),
            f"{name}_count": F.isnotnull(name).cast("int"),
        }
    return (
        totals.unionByName(
            messages.withColumns(increments).select(*_NODE_PERIOD_SCHEMA)
        )
        .groupBy(*_NODE_KEY, "day")
        .agg(*(F.sum(name).alias(name) for name in _TOTALS_SCHEMA))
    )


def _build_day_filter(batch_df: DataFrame) -> Column:
    """Build a predicate on the days present in the batch to avoid scanning the full history."""
    try:
        days = collect_bounded(
            batch_df.select("day").distinct(), _MAX_IN_FILTER_DAYS, "days"
        )
    except RowLimitExceededError:
        return F.lit(True)
    return F.col("day").isin([row.day for row in days])


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.unix_date(F.to_date("period_start")))
