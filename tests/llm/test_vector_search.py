import numpy as np
import pytest

from fitloom.llm.vector_search import (
    TreeSetting,
    build_index,
    calibrate,
    nearest_neighbors,
    search,
)
from fitloom.llm.vector_search.tree import KMeansTree
from fitloom.session import create_local_df
from tests.llm.corpus import with_conflicting_columns

K = 20


def frame(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_top_k(vectors, query_id):
    scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
    ranked_ids = [
        vec_id
        for vec_id in np.lexsort((np.arange(len(vectors)), -scores))
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(ranked_ids[:K], 1)
    ]


@pytest.mark.parametrize(("n_clusters", "most_visited"), [(1, 0.9), (60, 0.3)])
def test_calibrated_search_meets_target_recall(spark, n_clusters, most_visited):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, 24)) * 3 * (n_clusters > 1)
    vectors = rng.choice(centroids, 4000) + rng.normal(size=(4000, 24))
    vectors *= rng.lognormal(0, 0.3, (4000, 1))
    df = frame(spark, enumerate(vectors.tolist()))
    index = build_index(df, shard_rows=1000)
    queries_df = df.filter("vec_id % 20 = 0")
    leaf_visits, _ = calibrate(index, queries_df, K, max_queries=50)
    actual = nearest_neighbors(index, queries_df, K, leaf_visits).collect()
    exact_hits = (
        hit
        for query_id in range(0, 4000, 20)
        for hit in brute_force_top_k(vectors, query_id)
    )
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in exact_hits}
    assert len(actual) == len(expected) and index.layout.n_rows == 4000
    assert len(
        expected & {(row.query_id, row.vec_id, row.score) for row in actual}
    ) >= 0.9 * len(expected)
    assert leaf_visits < most_visited * len(index.tree.leaves())


def test_exhaustive_search_is_exact_with_ties_skew_and_multiple_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "PROBES_PER_TASK", 10)
    monkeypatch.setattr(search, "PROBES_PER_ROW", 0.4)
    vectors = np.random.default_rng(0).integers(1, 4, (600, 5)) * 0.1
    vectors[::3] = vectors[0]
    df = frame(spark, enumerate(vectors.tolist()))
    index = build_index(df, shard_rows=50)
    assert (
        max(row["count"] for row in index.rows.groupBy("shard").count().collect()) < 100
    )
    neighbors_df = nearest_neighbors(
        index, df.filter("vec_id % 20 = 0"), K, len(index.tree.leaves())
    )
    expected = [
        hit
        for query_id in range(0, 600, 20)
        for hit in brute_force_top_k(vectors, query_id)
    ]
    assert sorted(neighbors_df.collect()) == expected


def test_search_skips_invalid_vectors_and_returns_all_candidates_if_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0] * 3,
    ]
    valid_rows = [(-20, [1.0, 0.0]), (-2, [-3.0, 1.0])] * 2 + [(-1, [2.0, 5.0])]
    df = frame(spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])])
    df = with_conflicting_columns(df, "rank")
    index = build_index(df, TreeSetting(leaf_size=1))
    neighbors_df = nearest_neighbors(
        index, df.filter("vec_id % 5 = 0"), K, leaf_visits=1
    )
    assert sorted(neighbors_df.collect()) == [(-20, 1, -1, 2.0), (-20, 2, -2, -3.0)]


def test_traversal_visits_each_leaf_once_and_starts_near_query():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    tree = KMeansTree.fit(points, TreeSetting(branching=4))
    visit_order = list(tree.best_bins(np.array([1.0, 0, 0])))
    assert sorted(visit_order) == sorted(tree.leaves()) and len(visit_order) > 16
    assert tree.place(points[points[:, 0].argmax(), None])[0] in visit_order[:8]
