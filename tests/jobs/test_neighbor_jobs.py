from dataclasses import replace
from functools import cache
from itertools import compress

import numpy as np
import pytest
from fitloom.plans.campaigns import neighbors as campaigns
from fitloom.plans.embeddings import embedding_cosine_vote
from tests import brute_force
from tests.jobs.inputs import (
    load_campaign_points_in_hundredths,
    to_sorted_pandas,
    load_spike_points,
)
from tests.tables import run_sql, run_reference_sql_as_pandas


class BruteForceNeighbors:
    """Reference k-NN classifier that exhaustively searches each row's allowed candidates."""

    def __init__(self, table, points, candidate_filter, unit=None):
        self.table = table
        self.points = points
        self.allowed = candidate_filter
        self.unit = unit
        self.ids = table.iloc[:, 0].to_numpy()
        self.labels = table.label.to_numpy()
        self.nearest = cache(self._nearest)

    def _nearest(self, metric):
        neighbor_lists = []
        for row, point in enumerate(self.points):
            candidates = np.flatnonzero(self.allowed(row))
            distances = brute_force.compute_distances(
                point, self.points[candidates], metric
            )
            distances = (
                distances * self.unit
                if self.unit and metric != "cosine"
                else distances.round(9)
            )
            top_k = brute_force.nearest(distances, self.ids[candidates], 20)
            neighbor_lists.append((distances[top_k], candidates[top_k]))
        return neighbor_lists

    def predict(self, k, weights="uniform", metric="euclidean"):
        tolerance = 1e-9 if self.unit else 0
        predictions = [
            brute_force.vote(
                distances[:k], self.labels[indices[:k]], weights, tolerance
            )
            for distances, indices in self.nearest(metric)
        ]
        return np.array(predictions, dtype=float)

    def assert_curve(self, rows):
        for row in rows:
            params = {
                name: row[name] for name in ("k", "weights", "metric") if name in row
            }
            scored_df = self.table.assign(
                guess=self.predict(**{"k": 3, **params})
            ).dropna()
            split_df = scored_df[scored_df.split == row.split]
            assert row.n_rows == len(split_df)
            assert row.error_rate == pytest.approx(
                (split_df.guess != split_df.label).mean()
            )
            assert row.auc == pytest.approx(
                brute_force.auc(split_df.label, split_df.guess)
            )


@pytest.fixture(scope="module")
def homes(awkward):
    table, points = load_spike_points(awkward)
    home_ids = table.home_id.to_numpy()
    is_train = (table.split == "train").to_numpy()
    return BruteForceNeighbors(
        table, points, lambda row: is_train & (home_ids == home_ids[row])
    )


@pytest.fixture(scope="module")
def projects(awkward):
    table, scaled_points = load_campaign_points_in_hundredths(awkward)
    return BruteForceNeighbors(
        table, scaled_points, lambda _: table.split == "train", unit=0.01
    )


def test_campaign_neighbors_match_brute_force(spark, awkward, projects):
    actual = campaigns.campaign_nearest_neighbors(spark, awkward)
    actual = to_sorted_pandas(actual, "metric", "campaign_id", "rank")
    for metric in ("euclidean", "manhattan"):
        neighbor_lists = list(
            compress(projects.nearest(metric), projects.table.split == "test")
        )
        distances, indices = (
            np.array(values)[:, :5].ravel() for values in zip(*neighbor_lists)
        )
        metric_df = actual[actual.metric == metric]
        assert metric_df.neighbor_id.tolist() == projects.ids[indices].tolist()
        assert metric_df.neighbor_label.tolist() == projects.labels[indices].tolist()
        np.testing.assert_allclose(metric_df.distance, distances)


def test_campaign_knn_study_matches_brute_force(spark, awkward, projects):
    actual = to_sorted_pandas(
        campaigns.campaign_knn_study(spark, awkward), "campaign_id"
    )
    np.testing.assert_array_equal(actual.baseline, projects.predict(5))
    np.testing.assert_array_equal(
        actual.tuned, projects.predict(20, metric="manhattan")
    )


def test_campaign_knn_curves_match_brute_force(spark, awkward, projects):
    rows = campaigns.campaign_knn_curves(spark, awkward).collect()
    assert len(rows) == 46
    projects.assert_curve(rows)


def test_campaign_grid_search_uses_out_of_fold_predictions(spark, awkward, projects):
    train = run_reference_sql_as_pandas(awkward, "campaign_folds", "campaign_id")
    folds = train.fold_of_3.to_numpy()
    scaled_points = projects.points[projects.table.split == "train"]
    reference = BruteForceNeighbors(
        train, scaled_points, lambda row: folds != folds[row], unit=0.01
    )
    rows = campaigns.campaign_knn_grid_search(spark, awkward).collect()
    assert len(rows) == 42
    for metric, k, weights, mean, std, _ in rows:
        accuracies = (
            (reference.predict(k, weights, metric) == train.label).groupby(folds).mean()
        )
        assert (mean, std) == pytest.approx((accuracies.mean(), accuracies.std(ddof=0)))
    best = max(rows, key=lambda row: round(row.mean_accuracy, 12))
    assert [row for row in rows if row.is_best] == [best]


def test_embedding_classification_is_leave_one_out(spark, awkward):
    valid_embeddings_sql = """SELECT vec_id, label, embedding FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = 64 AND list_max(embedding) > 0
        ORDER BY vec_id"""
    table = run_sql(awkward, valid_embeddings_sql).to_pandas()
    points = np.stack(table.embedding).astype(float)
    reference = BruteForceNeighbors(
        table, points, lambda row: table.label.notna() & (table.index != row)
    )
    actual = to_sorted_pandas(embedding_cosine_vote(spark, awkward), "vec_id")
    np.testing.assert_array_equal(
        actual.predicted, reference.predict(3, "distance", "cosine")
    )
    nearest_indices = [indices[0] for _, indices in reference.nearest("cosine")]
    np.testing.assert_array_equal(actual.nearest_id, reference.ids[nearest_indices])
