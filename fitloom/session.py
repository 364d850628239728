"""Spark session setup and helpers for checkpointing, caching and partitioning."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression is slow for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class RowLimitExceededError(ValueError):
    """Raised when a result collected to the driver, such as a vocabulary, exceeds its row limit."""


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session; ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("fitloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fitloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def unless_set(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Set a Spark config value for the duration of a ``with`` block, unless it is already set."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def task_slots(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of concurrent task slots."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, assumed to suit the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_num_partitions(df: DataFrame) -> int:
    """Return the partition count; this triggers no job for a scan or a materialized DataFrame."""
    return df.select().rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition ``df`` ahead of expensive work if at least half the task slots would be idle.

    A large input already has enough partitions and is returned without a shuffle.
    """
    slots = task_slots(df.sparkSession)
    return df if 2 * get_num_partitions(df) > slots else df.repartition(slots, id_col)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, or raise if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise RowLimitExceededError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as weights, without running a job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct_type)
    table = pa.table([pa.array(values) for values in columns], names=struct_type.names)
    return spark.createDataFrame(table, struct_type)
