"""Assign texts to comparison groups that keep task size bounded without losing any edges.

Texts that share a sketch form a bucket, and a small bucket is compared as a single group. A hot
(``crowded``) bucket holds a large cluster of near duplicates, unrelated texts that share a passage,
or both. Its texts are first compared in random blocks, which is enough to merge a cluster.
``build_exhaustive_groups`` then covers every pair that is still in different classes.

Each text has weight 1, or more if it is very long, so weight limits also bound memory use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.frames import stored

CROWD_WEIGHT = 64
BLOCK_WEIGHT = 256

_SHINGLES_PER_WEIGHT_UNIT = 4096
# Blocks from different buckets overlap, which connects a cluster's members transitively.
_HOT_GROUPS_PER_TEXT = 3


def bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per text and shared ``bucket``, with the bucket's ``load`` and minimum id."""
    weight = F.expr(f"1 + n_shingles DIV {_SHINGLES_PER_WEIGHT_UNIT}").alias("weight")
    members = sketches.select("id", weight, F.explode("sketches").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.sum("weight").alias("load"),
            F.min("id").alias("leader"),
            F.max("id").alias("last"),
        )
        .filter("leader < last")
        .select(
            "bucket", "load", "leader", (F.col("load") > CROWD_WEIGHT).alias("crowded")
        )
    )
    return members.join(stored(buckets), "bucket")


def build_initial_groups(members: DataFrame) -> DataFrame:
    """Return ``group`` and ``id`` rows for whole small buckets and random blocks of hot buckets.

    Small buckets with the same minimum id (``leader``) mostly overlap, so they share one group.
    """
    small_groups = members.filter("NOT crowded").select(
        F.xxhash64("leader").alias("group"), "id"
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("load", "bucket")
    )
    block = _block_index("bucket", F.ceil(F.col("load") / CROWD_WEIGHT))
    hot_groups = (
        members.filter("crowded")
        .withColumn("turn", bucket_rank)
        .filter(F.col("turn") <= _HOT_GROUPS_PER_TEXT)
        .select(F.xxhash64("bucket", block).alias("group"), "id")
    )
    return small_groups.union(hot_groups).distinct()


def find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span several classes, with the minimum class as ``crowd``."""
    class_ranges = members.groupBy("bucket").agg(
        F.min("class").alias("crowd"), F.max("class").alias("last")
    )
    return members.join(
        stored(class_ranges.filter("crowd < last").drop("last")), "bucket"
    )


def build_exhaustive_groups(members: DataFrame) -> DataFrame:
    """Return ``group``, ``id`` and ``class`` rows covering all cross-class pairs per ``crowd``.

    Members with the same ``crowd`` key are split into blocks, and each pair of blocks forms a
    group. The largest class gets its own blocks, which are not paired with each other, so the cost
    of a huge cluster is proportional to the number of texts outside it.
    """
    members = stored(members.select("crowd", "id", "class", "weight").distinct())
    loads = members.groupBy("crowd", "class").agg(F.sum("weight").alias("load"))
    block_counts = loads.groupBy("crowd").agg(
        F.max(F.struct("load", "class"))["class"].alias("largest"),
        F.ceil(F.max("load") / BLOCK_WEIGHT).alias("n_inner"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_WEIGHT).alias("n_outer"),
    )
    in_largest = F.expr("class = largest")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    block = F.when(in_largest, n_outer + _block_index("crowd", n_inner)).otherwise(
        _block_index("crowd", n_outer)
    )
    n_paired_blocks = F.when(in_largest, n_outer).otherwise(n_outer + n_inner)
    pair_key = F.xxhash64(
        "crowd", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        members.join(stored(block_counts), "crowd")
        .withColumns(
            {
                "block": block,
                "partner": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)),
            }
        )
        .select(pair_key.alias("group"), "id", "class")
    )


def _block_index(key_col: str, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key_col, "id"), n_blocks)
