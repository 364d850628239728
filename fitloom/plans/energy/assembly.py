"""Joining meter logs, sensor messages and station weather into readings per home and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.dates import period_start
from fitloom.functions.hashing import uniform
from fitloom.jobs import job
from fitloom.operators.cleaning import nullify_non_finite
from fitloom.operators.joins import Lookup, align_columns, latest_per_key
from fitloom.sources.folders import Output, open_output
from fitloom.sources.schemas import (
    MEASUREMENTS,
    RANDOM_CONTROLS,
    SENSOR_NODES,
    WEATHER_COLUMNS,
)
from fitloom.sources.tables import read_table

PERIOD_MINUTES = 10
FEEDS = ("meter_logs", "sensor_messages", "weather_reports")
PERIOD_KEY = ("home_id", "period_start")

_RANDOM_CONTROL_RANGE = 50.0


def assign_log_periods(logs: DataFrame) -> DataFrame:
    """Add ``period_start`` to meter logs; drop null timestamps and nullify non-finite values."""
    valid_logs = logs.filter(F.isnotnull("logged_at"))
    bucketed = valid_logs.withColumn(
        "period_start", period_start("logged_at", PERIOD_MINUTES)
    )
    return nullify_non_finite(bucketed.drop("logged_at"), ["appliances", "lights"])


def assign_message_periods(messages: DataFrame) -> DataFrame:
    """Add ``period_start`` to sensor messages and deduplicate them by ``message_id``.

    Messages with a null timestamp or an unknown node are dropped; non-finite values become null.
    """
    valid_messages = messages.filter(
        F.isnotnull("sent_at") & F.col("node").isin(list(SENSOR_NODES))
    )
    bucketed = valid_messages.withColumn(
        "period_start", period_start("sent_at", PERIOD_MINUTES)
    )
    value_cols = ["temperature", "humidity"]
    projected = bucketed.select("message_id", *PERIOD_KEY, "node", *value_cols)
    return nullify_non_finite(projected, value_cols).dropDuplicates(["message_id"])


def build_hourly_weather_lookup(reports: DataFrame, columns: Sequence[str]) -> Lookup:
    """Build a lookup of the latest report per station and clock hour for ``with_weather``."""
    hour_start = period_start("observed_at", 60).alias("hour_start")
    join_keys = ["station_id", "hour_start"]
    projected = reports.select("station_id", hour_start, "report_id", *columns)
    latest = latest_per_key(projected, join_keys, ["report_id"])
    return Lookup(nullify_non_finite(latest.drop("report_id"), columns), join_keys)


def with_weather(periods: DataFrame, weather: Lookup) -> DataFrame:
    """Join weather on station and hour; periods without a matching report get nulls."""
    periods_with_hour = periods.withColumn(
        "hour_start", period_start("period_start", 60)
    )
    return weather.join(periods_with_hour, id_col="home_id").drop("hour_start")


def assemble_readings(
    logs: DataFrame, messages: DataFrame, reports: DataFrame
) -> DataFrame:
    """Join the feeds into one reading per home and logged period, regardless of arrival order.

    The latest log is kept when a period has duplicates. Two random control columns with no
    predictive signal are added as a baseline for feature screening.
    """

    def avg_for_node(node: int, column: str) -> Column:
        return F.expr(f"avg(if(node = {node}, {column}, NULL))")

    sensors = (
        assign_message_periods(messages)
        .groupBy(*PERIOD_KEY)
        .agg(
            *(
                avg_for_node(node, "temperature").alias(f"t{node}")
                for node in SENSOR_NODES
            ),
            *(
                avg_for_node(node, "humidity").alias(f"rh_{node}")
                for node in SENSOR_NODES
            ),
        )
    )
    meters = latest_per_key(assign_log_periods(logs), PERIOD_KEY, ["log_id"])
    joined = align_columns([meters, sensors], PERIOD_KEY, "left")
    controls = {
        name: uniform(*PERIOD_KEY, seed=seed) * _RANDOM_CONTROL_RANGE
        for seed, name in enumerate(RANDOM_CONTROLS, 1)
    }
    return (
        with_weather(joined, build_hourly_weather_lookup(reports, WEATHER_COLUMNS))
        .withColumns(controls)
        .select(
            "home_id",
            F.col("period_start").alias("date_time"),
            "station_id",
            *MEASUREMENTS,
        )
    )


@job
def energy_table_assembly(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Build and write the 10-minute energy table from meter logs, sensor messages and weather."""
    readings = assemble_readings(*(read_table(spark, source, name) for name in FEEDS))
    return open_output(spark, output).write("assembled_readings", readings)


@job
def meter_sensor_alignment(spark: SparkSession, source: str) -> DataFrame:
    """Outer-join meter logs and sensor messages by home and period to show gaps in either feed."""
    logs = assign_log_periods(read_table(spark, source, "meter_logs")).dropDuplicates(
        ["log_id"]
    )
    meters = logs.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_logs"),
        F.max_by("appliances", "log_id").alias("appliances"),
    )
    messages = assign_message_periods(read_table(spark, source, "sensor_messages"))
    sensors = messages.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_messages"),
        F.expr("bit_count(bit_or(shiftleft(1, node))) AS n_nodes"),
    )
    coverage = (
        F.when(F.isnull("n_messages"), "meter_only")
        .when(F.isnull("n_logs"), "sensors_only")
        .otherwise("both")
    )
    count_cols = ["n_logs", "n_messages", "n_nodes"]
    return (
        align_columns([meters, sensors], PERIOD_KEY)
        .select(*PERIOD_KEY, *count_cols, "appliances", coverage.alias("coverage"))
        .fillna(0, count_cols)
    )
