"""Campaign CSV ingestion and export, and incremental upserts into the stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.jobs import job
from fitloom.operators.cleaning import project
from fitloom.session import ensure_parallelism
from fitloom.sources.csv import (
    filter_data_lines,
    parse_records,
    scan_csv,
    write_parsed_records,
    write_csv,
)
from fitloom.sources.exports import CAMPAIGN_HEADERS
from fitloom.sources.folders import Output, OutputFolder, open_output
from fitloom.sources.keyed_table import KeyedTable
from fitloom.sources.schemas import CAMPAIGN_SCHEMA
from fitloom.sources.tables import read_table

_STORED_SCHEMA = {
    **CAMPAIGN_SCHEMA,
    "exported_at": "timestamp_ntz",
    "update_id": "bigint",
    "origin": "string",
}


def open_campaign_table(folder: OutputFolder, campaigns: DataFrame) -> KeyedTable:
    """Open the campaign table in ``folder``, initialising it from ``campaigns`` if missing."""
    table = KeyedTable(folder, _STORED_SCHEMA, ["campaign_id"])
    if not table.exists():
        initial_metadata = {
            "exported_at": F.lit(None),
            "update_id": F.lit(None),
            "origin": F.lit("kept"),
        }
        table.upsert(campaigns.withColumns(initial_metadata))
    return table


def get_latest_updates(
    table: KeyedTable, updates: DataFrame, recall: Sequence[str] = ()
) -> DataFrame:
    """Return each campaign's latest update, if it is newer than the stored row.

    Updates are ordered by export time, then update id, and always supersede an original row. This
    makes upserts idempotent and independent of batching and order. See ``KeyedTable.newer_rows``.
    """
    latest_updates = table.newer_rows(
        updates, ["exported_at", "update_id"], ["origin", *recall]
    )
    in_initial_load = F.col("previous.origin") != "inserted"
    return latest_updates.withColumn(
        "origin", F.when(in_initial_load, "updated").otherwise("inserted")
    )


@job
def campaign_csv_ingest(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Load CSV campaign exports into a typed table and quarantine malformed lines."""
    lines = ensure_parallelism(
        read_table(spark, source, "campaign_csv_lines"), "line_id"
    )
    data_lines = filter_data_lines(
        lines, header_start=f"{CAMPAIGN_HEADERS['campaign_id']},"
    )
    parsed = parse_records(
        data_lines, CAMPAIGN_SCHEMA, required=["campaign_id"], bare_dates=True
    )
    return write_parsed_records(parsed, CAMPAIGN_SCHEMA, open_output(spark, output))


@job
def campaign_csv_round_trip(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Write campaigns to CSV and read them back; only empty strings and NaN become null."""
    folder = open_output(spark, output)
    export_name = "campaigns_csv"
    campaigns = read_table(spark, source, "campaigns")
    path = folder.path(export_name)
    if folder.claim(export_name):
        write_csv(
            project(campaigns, keep=list(CAMPAIGN_SCHEMA), rename=CAMPAIGN_HEADERS),
            path,
        )
    schema = {
        CAMPAIGN_HEADERS.get(name, name): dtype
        for name, dtype in CAMPAIGN_SCHEMA.items()
    }
    return scan_csv(spark, path, schema, multi_line=True, line_end="\n").toDF(
        *CAMPAIGN_SCHEMA
    )


@job
def campaign_upsert(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Upsert newer exports into the stored campaign table; safe to interrupt and rerun."""
    folder = open_output(spark, output).subfolder("campaigns")
    table = open_campaign_table(folder, read_table(spark, source, "campaigns"))
    table.upsert(
        get_latest_updates(table, read_table(spark, source, "campaign_updates"))
    )
    return table.read().drop("update_id")
