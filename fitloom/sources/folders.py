"""Output folders for result tables, on any file system that Spark can write to.

This module never deletes or overwrites data. A table is considered committed only once Spark has
written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from fitloom.session import get_shared_dir

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_ROW_GROUP_OPTION = "parquet.block.row.count.limit"
_READER_BATCH_ROWS = 4_096
_VALUES_PER_BATCH = 2**22


class OutputFolder:
    """A folder of named Parquet tables.

    Writing to an already committed table raises an error, so stale results are never mistaken
    for new ones. With ``resume``, the committed table is reused instead, so that a restarted run
    can skip completed writes.
    """

    def __init__(self, spark: SparkSession, root: str, resume: bool = False):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.resume = resume
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this folder."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        """Return an ``OutputFolder`` for the subfolder ``name``."""
        return OutputFolder(self.spark, self.path(name), self.resume)

    def is_finished(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker."""
        return self._exists(f"{self.path(name)}/{_SUCCESS_MARKER}")

    def names(self) -> list[str]:
        """List the names of all entries in the folder, including uncommitted tables."""
        if not self._exists(self.root):
            return []
        entries = self._files.listStatus(self._hadoop_path(self.root))
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> DataFrame:
        """Read a committed table."""
        if not self.is_finished(name):
            raise FileNotFoundError(f"no finished table at {self.path(name)}")
        return self.spark.read.parquet(self.path(name))

    def claim(self, name: str) -> bool:
        """Prepare to write ``name``; return False if a resumed run should reuse the table."""
        if self.is_finished(name):
            if not self.resume:
                raise FileExistsError(
                    f"{self.path(name)} already holds a finished table"
                )
            return False
        if self._exists(self.path(name)):
            self._keep_for_inspection(name)
        return True

    def write(self, name: str, df: DataFrame, vector_width: int = 1) -> DataFrame:
        """Write ``df`` as table ``name`` and return a DataFrame backed by the stored files.

        Very wide vectors use smaller row groups, because readers size batches by row count.
        """
        if not self.claim(name):
            return self.read(name)
        writer = df.write.option(_SUCCESS_MARKER_OPTION, "true")
        if vector_width * _READER_BATCH_ROWS > _VALUES_PER_BATCH:
            writer.option(
                _ROW_GROUP_OPTION, math.ceil(_VALUES_PER_BATCH / vector_width)
            )
        writer.parquet(self.path(name))
        logger.info("wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small table, such as weights or per-model scores, as a single file."""
        return self.write(name, df.coalesce(1))

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` has input files and all of them are under this folder."""
        root = self._files.makeQualified(self._hadoop_path(self.root)).toUri().getPath()
        paths = [unquote(urlparse(file).path) for file in df.inputFiles()]
        return bool(paths) and all(path.startswith(f"{root}/") for path in paths)

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))

    def _keep_for_inspection(self, name: str) -> None:
        """Move a partially written table to a hidden path so that its name can be reused."""
        backup_path = self.path(f"_unfinished-{name}-{uuid.uuid4().hex[:8]}")
        if not self._files.rename(
            self._hadoop_path(self.path(name)), self._hadoop_path(backup_path)
        ):
            raise OSError(f"the unfinished table at {self.path(name)} is in the way")
        logger.warning(
            "found %s unfinished; it is kept at %s", self.path(name), backup_path
        )


def escape_glob_path(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))


Output = str | OutputFolder | None


def open_output(spark: SparkSession, output: Output) -> OutputFolder:
    """Resolve a job's ``output``, defaulting to a new folder under the shared directory."""
    if isinstance(output, OutputFolder):
        return output
    return OutputFolder(
        spark, output or f"{get_shared_dir(spark)}/fitloom-{uuid.uuid4().hex}"
    )
