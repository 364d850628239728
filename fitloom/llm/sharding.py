"""Sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking the next free slot in its permutation. Slot counts therefore
differ by at most one, and adding or removing a shard remaps few keys among the other shards.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.frames import column
from fitloom.operators.joins import unique_column_name

DEFAULT_SLOTS = 65_537
# Limits the size of the broadcast lookup table.
MAX_SLOTS = 2**21


@dataclass(frozen=True)
class ShardTable:
    """A lookup table that maps each slot to a shard id."""

    owners: tuple[int, ...]

    @classmethod
    def fill(cls, shards: Iterable[int], n_slots: int = DEFAULT_SLOTS) -> ShardTable:
        """Build a table by distributing ``n_slots`` slots across ``shards``.

        ``n_slots`` must be prime. Using 100 slots per shard keeps the imbalance within 1%.
        """
        shards = sorted(set(shards))
        if not 0 < len(shards) <= n_slots <= MAX_SLOTS:
            raise ValueError(
                f"need at least one shard, and from one slot each up to {MAX_SLOTS}"
            )
        if n_slots < 2 or any(
            n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
        ):
            raise ValueError(f"the number of slots must be prime, not {n_slots}")
        owners: list[int | None] = [None] * n_slots
        round_robin = itertools.cycle(
            [(shard, preferences(shard, n_slots)) for shard in shards]
        )
        for shard, permutation in itertools.islice(round_robin, n_slots):
            owners[next(slot for slot in permutation if owners[slot] is None)] = shard
        return cls(tuple(owners))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with ``slot`` and ``shard`` columns."""
        owners = F.from_json(F.lit(json.dumps(self.owners)), "array<int>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "shard")
        )


def preferences(shard: int, n_slots: int) -> Iterator[int]:
    """Return a shard's slot permutation. Any stride covers all slots if ``n_slots`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + i * stride) % n_slots for i in range(n_slots))


def assign_shards(
    rows: DataFrame, table: ShardTable, key_col: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Keys are hashed as strings, so widening the key type does not change assignments. All rows are
    preserved. Equal keys map to the same shard, as do all null keys.
    """
    slot_col = unique_column_name(rows, "slot")
    shard_col = unique_column_name(rows, "shard")
    slot = F.pmod(F.xxhash64(column(key_col).cast("string")), F.lit(len(table.owners)))
    lookup_df = F.broadcast(table.to_frame(rows.sparkSession).toDF(slot_col, shard_col))
    joined_df = rows.withColumn(slot_col, slot.cast("int")).join(
        lookup_df, slot_col, "left"
    )
    return joined_df.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(
    rows: DataFrame, table: ShardTable, path: str, key_col: str = "doc_id"
) -> DataFrame:
    """Write all rows to ``path/shard=<number>`` as Parquet and return a DataFrame that reads them.

    ``path`` must not already exist. Large shards, such as those with a hot key, are split across
    tasks and files by size. Empty input produces no partition directories and an empty DataFrame.
    """
    sharded_df = assign_shards(rows, table, key_col)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(path)
