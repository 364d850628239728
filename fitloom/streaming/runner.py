"""Helpers for running streaming queries that checkpoint to an output folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fitloom.sources.folders import OutputFolder


def append_to_table(
    stream: DataFrame,
    folder: OutputFolder,
    name: str,
    interval: str | None,
    *partition_columns: str,
) -> DataFrame:
    """Append a stream to a Parquet table exactly once and return the table as a batch DataFrame."""
    writer = stream.writeStream.format("parquet").option("path", folder.path(name))
    _run_query(
        writer.partitionBy(*partition_columns) if partition_columns else writer,
        folder,
        interval,
    )
    return folder.spark.read.schema(stream.schema).parquet(folder.path(name))


def for_each_batch(
    stream: DataFrame,
    folder: OutputFolder,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay the last one."""
    _run_query(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        interval,
    )


def _run_query(
    writer: DataStreamWriter, folder: OutputFolder, interval: str | None
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", folder.path("progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
