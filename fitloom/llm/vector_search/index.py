"""Build a vector index by assigning vectors to tree leaves and packing them into bounded shards."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.arrow_text import share
from fitloom.llm.frames import bounded_sample, column, stored
from fitloom.llm.vector_search.tree import KMeansTree, TreeSetting
from fitloom.session import create_local_df


class ShardLayout(NamedTuple):
    """Contiguous row ranges for the leaves, split into shards of ``shard_rows`` rows.

    A large leaf can span multiple shards.
    """

    starts: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @property
    def n_rows(self) -> int:
        """The number of indexed vectors."""
        return int(self.sizes.sum())

    def shards_of(self, leaves: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group ``leaves`` by the shards containing their rows, as ``(shard, leaves)`` pairs."""
        leaves = leaves[self.sizes[leaves] > 0]
        leaves = leaves[np.argsort(self.starts[leaves])]
        first_shard = self.starts[leaves] // self.shard_rows
        spans = (
            (self.starts[leaves] + self.sizes[leaves] - 1) // self.shard_rows
            - first_shard
            + 1
        )
        shards = np.repeat(first_shard - (spans.cumsum() - spans), spans) + np.arange(
            spans.sum()
        )
        shard_ids, offsets = np.unique(shards, return_index=True)
        return zip(shard_ids.tolist(), np.split(np.repeat(leaves, spans), offsets[1:]))


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and its indexed ``rows`` (``id``, ``vector``, ``leaf`` and ``shard``)."""

    tree: KMeansTree
    layout: ShardLayout
    rows: DataFrame

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return self.tree.centres.shape[1]


def build_index(
    vectors: DataFrame,
    setting: TreeSetting = TreeSetting(),
    shard_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Fit the tree on a bounded sample and index all valid rows in shared storage.

    A row is dropped if its id is null or if its vector is null, is all zeros, has a null or
    non-finite component, or does not have the most common dimension. Searching an empty index
    returns no results.
    """
    valid_df = select_valid_vectors(vectors, id_col, vector_col)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, _ = length_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(F.size("vector") == dimension)

    sample_size = max(
        1, min(setting.max_sample, setting.max_sample_values // dimension)
    )
    sample = (
        bounded_sample(valid_df, sample_size, ["id"], setting.seed)
        .toArrow()["vector"]
        .combine_chunks()
    )
    tree = KMeansTree.fit(
        as_matrix(sample) if len(sample) else np.zeros((1, dimension)), setting
    )
    shared_tree = share(vectors.sparkSession, tree)

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(shared_tree.value.place(as_matrix(batch)))

    assigned_df = stored(
        valid_df.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("vector"))
    )
    layout = _build_shard_layout(assigned_df, tree, shard_rows)
    extents = [
        (leaf, layout.starts[leaf], layout.sizes[leaf]) for leaf in tree.leaves()
    ]
    extents = create_local_df(
        vectors.sparkSession, extents, "leaf int, start long, size long"
    )
    shard = F.expr(f"(start + pmod(xxhash64(id), size)) DIV {shard_rows}").alias(
        "shard"
    )
    rows = assigned_df.join(F.broadcast(extents), "leaf").select(
        "id", "vector", "leaf", shard
    )
    return VectorIndex(tree, layout, rows)


def select_valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite, nonzero vector."""
    df = vectors.select(column(id_col).cast("long"), column(vector_col)).toDF(
        "id", "vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return df.filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _build_shard_layout(
    assigned_df: DataFrame, tree: KMeansTree, shard_rows: int
) -> ShardLayout:
    starts, sizes = np.zeros((2, len(tree.centres)), np.int64)
    for leaf, size in assigned_df.groupBy("leaf").count().collect():
        sizes[leaf] = size
    leaf_order = tree.leaves()
    starts[leaf_order] = sizes[leaf_order].cumsum() - sizes[leaf_order]
    return ShardLayout(starts, sizes, shard_rows)
