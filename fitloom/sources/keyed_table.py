"""A merge-on-read Parquet table with idempotent upserts by key.

Each upsert appends one folder of changed rows, so its cost scales with the change, not the table.
Reads return the latest row per key. An upsert becomes visible atomically when its folder is
committed; a partial write is ignored and can be retried. Only one writer per table is supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.joins import Lookup, latest_per_key
from fitloom.session import materialize, create_local_df
from fitloom.sources.folders import OutputFolder
from fitloom.sources.schemas import Schema, to_ddl


class _VersionRange(NamedTuple):
    """The inclusive range of upsert versions stored in one folder."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"changes-{self.first:010d}-{self.last:010d}"


class KeyedTable:
    """A table with the given ``schema``, stored in ``folder`` and unique on the non-null ``keys``.

    Once ``merge_every`` similarly sized folders accumulate, they are compacted into one, so reads
    open few folders however long the history is. If ``sort_by`` is given, files are sorted by that
    column so that filters on it can skip most of them.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: Schema,
        keys: Sequence[str],
        sort_by: str | None = None,
        merge_every: int = 16,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.sort_by = sort_by
        self.merge_every = merge_every

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        ranges = self._live_spans()
        return ranges[-1].last if ranges else -1

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._live_spans())

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self._resolve(self._live_spans()))

    def read_matching(
        self, keys_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, semi-joined with ``keys_df`` on the key columns it contains.

        ``where`` enables file skipping. It must only reference columns that never change for a key.
        """
        ranges = self._live_spans()
        if not ranges:
            return self.read()
        changes = self._changes(ranges)
        if where is not None:
            changes = changes.filter(where)
        join_keys = [key for key in self.keys if key in keys_df.columns]
        matching = Lookup(keys_df.select(join_keys).distinct(), join_keys).join(
            changes, "left_semi"
        )
        return self._current(latest_per_key(matching, self.keys, ["_version"]))

    def newer_rows(
        self,
        updates: DataFrame,
        order_by: Sequence[str],
        previous_cols: Sequence[str] = (),
        where: Column | None = None,
    ) -> DataFrame:
        """Return each key's latest update by ``order_by``, if it is newer than any stored row.

        The ``previous`` struct holds the ``order_by`` and ``previous_cols`` columns of the stored
        row that it would replace, if any. No other stored column is read.
        """
        latest = materialize(latest_per_key(updates, self.keys, order_by))
        stored = self.read_matching(latest, where)
        previous = stored.select(
            *self.keys, F.struct(*order_by, *previous_cols).alias("previous")
        )
        is_newer = F.struct(*order_by) > F.struct(
            *(f"previous.{name}" for name in order_by)
        )
        return latest.join(previous, self.keys, "left").filter(
            F.isnull("previous") | is_newer
        )

    def upsert(
        self,
        updates: DataFrame,
        version: int | None = None,
        withdraw: Column | None = None,
    ) -> None:
        """Upsert ``updates`` (one row per key), deleting the keys of rows that match ``withdraw``.

        Repeating the current ``version`` is a no-op, which makes it safe to replay a micro-batch.
        Any version other than the current or the next (the default) raises an error: the writer
        is out of sync with the table, and continuing would lose or duplicate rows.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version == current_version:
            # A stateful stream only commits its state once every partition has been read.
            updates.write.format("noop").mode("append").save()
            return
        if version != current_version + 1:
            raise ValueError(
                f"{self.folder.root} is at version {current_version}, not {version - 1}"
            )
        changes = updates.select(
            *(F.col(name).cast(dtype) for name, dtype in self.schema.items()),
            F.lit(version).cast("long").alias("_version"),
            (F.lit(False) if withdraw is None else withdraw.eqNullSafe(True)).alias(
                "_withdrawn"
            ),
        )
        self._write(_VersionRange(version, version), changes)
        self._merge_small_folders()

    def obsolete_folders(self) -> list[str]:
        """List the folders that are no longer read, so that a retention job can delete them."""
        active_names = {version_range.name for version_range in self._live_spans()}
        current_version = self.version()
        candidates = [
            version_range
            for version_range in self._all_spans()
            if version_range.last <= current_version
        ]
        return [
            self.folder.path(version_range.name)
            for version_range in candidates
            if version_range.name not in active_names
        ]

    def _all_spans(self) -> list[_VersionRange]:
        matches = (
            re.fullmatch(r"changes-(\d+)-(\d+)", name) for name in self.folder.names()
        )
        return [
            _VersionRange(int(match[1]), int(match[2])) for match in matches if match
        ]

    def _live_spans(self) -> list[_VersionRange]:
        """Return the committed version ranges not superseded by compaction, oldest first."""
        active: list[_VersionRange] = []
        for version_range in sorted(
            self._all_spans(), key=lambda r: (r.first, -r.last)
        ):
            if (
                not active or version_range.first > active[-1].last
            ) and self.folder.is_finished(version_range.name):
                active.append(version_range)
        return active

    def _merge_small_folders(self) -> None:
        while len(tail := self._live_spans()[-self.merge_every :]) == self.merge_every:
            if tail[0].last - tail[0].first > tail[-1].last - tail[-1].first:
                return
            compacted = self._resolve(tail)
            if self.sort_by:
                compacted = compacted.repartitionByRange(self.sort_by, *self.keys)
            self._write(_VersionRange(tail[0].first, tail[-1].last), compacted)

    def _write(self, version_range: _VersionRange, changes: DataFrame) -> None:
        ordered = (
            changes.sortWithinPartitions(self.sort_by) if self.sort_by else changes
        )
        self.folder.write(version_range.name, ordered)

    def _changes(self, ranges: Sequence[_VersionRange]) -> DataFrame:
        spark = self.folder.spark
        storage_schema = to_ddl(
            {**self.schema, "_version": "bigint", "_withdrawn": "boolean"}
        )
        if not ranges:
            return create_local_df(spark, [], storage_schema)
        return spark.read.schema(storage_schema).parquet(
            *(self.folder.path(version_range.name) for version_range in ranges)
        )

    def _resolve(self, ranges: Sequence[_VersionRange]) -> DataFrame:
        """Return the latest change per key.

        The oldest folder is by far the largest, so it is anti-joined rather than deduplicated.
        """
        if len(ranges) < 2:
            return self._changes(ranges)
        recent_changes = self._changes(ranges[1:])
        unchanged = self._changes(ranges[:1]).join(
            recent_changes, self.keys, "left_anti"
        )
        return unchanged.unionByName(
            latest_per_key(recent_changes, self.keys, ["_version"])
        )

    def _current(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col("_withdrawn")).select(*self.schema)
