"""Search the vector index and calibrate the number of leaf visits to a target recall.

Each query traverses the tree and emits one probe per shard containing its selected leaves.
Queries run in batches to limit in-flight probes to a small multiple of the index size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.arrow_text import share
from fitloom.llm.frames import bounded_sample, stored
from fitloom.llm.vector_search.index import VectorIndex, as_matrix, select_valid_vectors
from fitloom.llm.vector_search.shard_scan import HITS_SCHEMA, scan_shard
from fitloom.operators.joins import Lookup
from fitloom.session import materialize, ensure_parallelism

# Shards that receive more probes than this are salted across multiple tasks.
PROBES_PER_TASK = 4096
# Maximum number of probes per indexed vector in one query batch.
PROBES_PER_ROW = 4

_PROBE_EXPANSION_FACTOR = 1.1


class Calibration(NamedTuple):
    """The number of leaf visits per query and the recall measured on the calibration queries."""

    leaf_visits: int
    recall: float


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    max_queries: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Calibration:
    """Increase leaf visits until mean recall minus two standard errors reaches ``target_recall``.

    Recall is measured on at most ``max_queries`` queries, using a full scan as ground truth.
    """
    n_leaves = len(index.tree.leaves())
    valid_df = _select_valid_queries(index, queries, id_col, vector_col)
    sample_df = materialize(bounded_sample(valid_df, max_queries, ["id"], seed=1))
    ground_truth = _search(index, sample_df, k, n_leaves).groupBy(
        F.col("query_id").alias("id")
    )
    rows = (
        ground_truth.agg(F.collect_list("leaf").alias("leaves"))
        .join(sample_df, "id")
        .collect()
    )
    if not rows:
        return Calibration(n_leaves, 1.0)

    # Zero-based rank of each true neighbor's leaf in the query's traversal order.
    leaf_ranks = []
    for row in sorted(rows):
        traversal = index.tree.best_bins(np.array(row.vector))
        rank_by_leaf = {leaf: rank for rank, leaf in enumerate(traversal)}
        leaf_ranks.append(np.array([rank_by_leaf[leaf] for leaf in row.leaves]))
    leaf_visits = 1
    while True:
        recalls = np.array([(ranks < leaf_visits).mean() for ranks in leaf_ranks])
        lower_bound = recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
        if lower_bound >= target_recall or leaf_visits == n_leaves:
            return Calibration(leaf_visits, float(recalls.mean()))
        leaf_visits = min(n_leaves, math.ceil(leaf_visits * _PROBE_EXPANSION_FACTOR))


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    leaf_visits: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbors by inner product, excluding its own id.

    Returns ``query_id``, a one-based ``rank``, the neighbor's id and the exact ``score``; ties go
    to the smaller id. A query continues past ``leaf_visits`` until it has ``k`` candidates or
    exhausts the index. Queries that fail the index's validation are dropped, and the rest are
    deduplicated by id.
    """
    valid_df = materialize(_select_valid_queries(index, queries, id_col, vector_col))
    layout = index.layout
    max_fanout = (
        np.sort(layout.sizes)[-leaf_visits:].sum() // layout.shard_rows + leaf_visits
    )
    n_probes = valid_df.count() * min(
        max_fanout, layout.n_rows // layout.shard_rows + 1
    )
    n_batches = max(
        1,
        math.ceil(n_probes / (PROBES_PER_ROW * max(layout.n_rows, layout.shard_rows))),
    )
    batch_id = F.pmod(F.xxhash64("id"), F.lit(n_batches))
    batches = (valid_df.filter(batch_id == i) for i in range(n_batches))
    hits = reduce(
        DataFrame.union, (stored(_search(index, df, k, leaf_visits)) for df in batches)
    )
    return hits.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _select_valid_queries(
    index: VectorIndex, queries: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    valid_df = select_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == index.dimension
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _search(
    index: VectorIndex, queries: DataFrame, k: int, leaf_visits: int
) -> DataFrame:
    probes = materialize(_build_probes(index, queries, k, leaf_visits))
    salt_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / PROBES_PER_TASK).alias("lanes")
    )
    lookup = Lookup(salt_counts, ["shard"])
    salt = F.pmod(F.xxhash64("shard", "query_id"), "lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    salted_probes = (
        lookup.join(probes, "inner", "query_id").withColumn("lane", salt).drop("lanes")
    )
    salted_rows = (
        lookup.join(index.rows, "inner").withColumn("lane", all_salts).drop("lanes")
    )

    def scan(shard_probes: pa.Table, shard_rows: pa.Table) -> pa.Table:
        return scan_shard(shard_probes, shard_rows, k)

    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        salted_rows.groupBy("shard", "lane")
    )
    hits = cogrouped.applyInArrow(scan, HITS_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _build_probes(
    index: VectorIndex, queries: DataFrame, k: int, leaf_visits: int
) -> DataFrame:
    shared_index = share(queries.sparkSession, (index.tree, index.layout))

    def route_queries(batch: pa.RecordBatch) -> Iterator[tuple]:
        tree, layout = shared_index.value
        for query_id, query in zip(batch["id"].to_pylist(), as_matrix(batch["vector"])):
            leaves, n_candidates = [], 0
            for leaf in tree.best_bins(query):
                leaves.append(leaf)
                n_candidates += layout.sizes[leaf]
                if len(leaves) >= leaf_visits and n_candidates > k:
                    break
            for shard, shard_leaves in layout.shards_of(np.array(leaves, np.int32)):
                yield shard, query_id, query, shard_leaves

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for probes in batched(
            (probe for batch in batches for probe in route_queries(batch)), 4096
        ):
            columns = [pa.array(values) for values in zip(*probes)]
            yield pa.record_batch(columns, ["shard", "query_id", "query", "leaves"])

    schema = "shard long, query_id long, query array<double>, leaves array<int>"
    return ensure_parallelism(queries, "id").mapInArrow(generate_probe_batches, schema)
