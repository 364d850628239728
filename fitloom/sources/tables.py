"""Source tables: ``<source>/<name>.parquet``, either one file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.cleaning import require_columns
from fitloom.sources.folders import escape_glob_path
from fitloom.sources.schemas import TABLE_SCHEMAS, to_ddl

# Limit the micro-batch size so that a backlog is processed in restartable increments.
MAX_BYTES_PER_BATCH = 256 * 2**30


def get_table_filename(name: str) -> str:
    """Return the table's file or folder name within the source folder."""
    return f"{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table, failing fast if any of its declared columns is missing."""
    table = spark.read.parquet(f"{source}/{get_table_filename(name)}")
    require_columns(table, TABLE_SCHEMAS[name], f"table {name}")
    return table


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Stream a source table with its declared schema, picking up new files as they arrive."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    escaped_source = escape_glob_path(source)
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(f"{escaped_source}/{{{get_table_filename(name)}}}")
    )
