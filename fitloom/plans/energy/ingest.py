"""Loading raw CSV exports of energy readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.session import ensure_parallelism
from fitloom.sources.csv import (
    filter_data_lines,
    infer_field_types,
    parse_records,
    write_parsed_records,
)
from fitloom.sources.folders import Output, open_output
from fitloom.sources.schemas import ENERGY_SCHEMA
from fitloom.sources.tables import read_table

HEADER_PREFIX = "date,"


def parse_energy_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV data lines, returning a status for each line and typed values for valid ones."""
    return parse_records(filter_data_lines(lines, HEADER_PREFIX), ENERGY_SCHEMA)


@job
def energy_csv_ingest(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Load CSV energy exports into a typed table and quarantine malformed lines."""
    lines = ensure_parallelism(read_table(spark, source, "energy_csv_lines"), "line_id")
    return write_parsed_records(
        parse_energy_lines(lines), ENERGY_SCHEMA, open_output(spark, output)
    )


@job
def csv_type_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer the field types of each energy export file to detect schema drift."""
    lines = ensure_parallelism(read_table(spark, source, "energy_csv_lines"), "line_id")
    return infer_field_types(
        filter_data_lines(lines, HEADER_PREFIX), len(ENERGY_SCHEMA), by=["file_name"]
    )
