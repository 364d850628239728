"""Data quality checks across the campaign and energy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.operators.joins import union_runs
from fitloom.operators.profiling import missing_values
from fitloom.sources.tables import read_table


@job
def missing_value_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the shape of both source tables and the missing (null or NaN) values per column."""
    table_names = ("campaigns", "energy_readings")
    reports = {
        name: missing_values(read_table(spark, source, name)) for name in table_names
    }
    return union_runs(reports, "table_name")
