"""Load well-formed CSV exports as source tables.

Columns are matched by header name, ignoring order and case; extra columns are dropped. A value
that cannot be cast fails the load; use the ingest jobs to quarantine invalid records instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.dates import parse_timestamp
from fitloom.operators.cleaning import cast_columns, drop_duplicate_columns, project
from fitloom.operators.joins import union_runs
from fitloom.sources.csv import scan_by_header, scan_csv
from fitloom.sources.schemas import (
    CAMPAIGN_SCHEMA,
    ENERGY_SCHEMA,
    MEASUREMENTS,
    TABLE_SCHEMAS,
    Schema,
)

# Map schema column names to export headers where the two differ.
ENERGY_HEADERS = {"date_time": "date"}
CAMPAIGN_HEADERS = {"campaign_id": "ID", "usd_pledged": "usd pledged"}


def read_energy_exports(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read exports as ``energy_readings``, treating each file as a separate home and site."""
    home_id = F.xxhash64(F.input_file_name())
    return _cast_to_schema(
        scan_csv(spark, path, "text", encoding), ENERGY_SCHEMA, ENERGY_HEADERS
    ).select(
        F.monotonically_increasing_id().alias("reading_id"),
        home_id.alias("site_id"),
        home_id.alias("home_id"),
        "*",
    )


def read_energy_deliveries(
    spark: SparkSession, deliveries: Mapping[int, str]
) -> DataFrame:
    """Read folders of readings that already have IDs, allowing schemas to differ between files.

    Returns the ``energy_readings`` columns plus the ``delivery`` number. Missing measurement
    columns are null, and an unparseable timestamp fails the load.
    """
    schema = TABLE_SCHEMAS["energy_readings"]

    def read_delivery(path: str) -> DataFrame:
        raw_df = scan_by_header(spark, path, partial(_normalize_header, ENERGY_HEADERS))
        missing_cols = {
            name: F.lit(None) for name in MEASUREMENTS if name not in raw_df.columns
        }
        return _cast_to_schema(raw_df.withColumns(missing_cols), schema, {})

    readings = union_runs(
        {delivery_id: read_delivery(path) for delivery_id, path in deliveries.items()},
        "delivery",
    )
    id_col, *other_cols = schema
    return readings.select(id_col, "delivery", *other_cols)


def read_campaign_exports(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read exports as ``campaigns``; a quoted name may span lines."""
    raw_df = scan_csv(spark, path, "text", encoding, multi_line=True)
    return _cast_to_schema(raw_df, CAMPAIGN_SCHEMA, CAMPAIGN_HEADERS)


EXPORT_READERS = {
    "energy_readings": read_energy_exports,
    "campaigns": read_campaign_exports,
}


def _normalize_header(headers: Mapping[str, str], header: str) -> str:
    column_by_header = {
        export_header.lower(): name for name, export_header in headers.items()
    }
    return column_by_header.get(header.lower(), header.lower())


def _cast_to_schema(
    df: DataFrame, schema: Schema, headers: Mapping[str, str]
) -> DataFrame:
    renamed = df.toDF(*(_normalize_header(headers, header) for header in df.columns))
    projected = project(drop_duplicate_columns(renamed), keep=list(schema))
    timestamp_cols = [
        name for name, dtype in schema.items() if dtype == "timestamp_ntz"
    ]
    return cast_columns(
        projected.withColumns({name: parse_timestamp(name) for name in timestamp_cols}),
        schema,
    )
