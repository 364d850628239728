"""Tests for campaign dimensionality reduction, feature selection and clustering."""

import numpy as np
import pytest

from fitloom.plans.campaigns import modelling
from tests import brute_force
from tests.jobs.inputs import campaign_vectors
from tests.tables import run_reference_sql_as_pandas


@pytest.fixture(scope="module")
def vectors(awkward):
    return campaign_vectors(awkward)[1]


@pytest.fixture(scope="module")
def scores(vectors):
    centered = vectors - vectors.mean(axis=0)
    components = np.linalg.svd(centered, full_matrices=False)[2][:10]
    return centered @ (
        components.T
        * np.sign(components[range(10), np.abs(components).round(6).argmax(axis=1)])
    )


def assert_clusters_converged(points, assignments):
    """Assert that clusters are numbered by size and each point is nearest to its own centroid."""
    sizes = np.bincount(assignments)
    assert len(sizes) == 4 and sizes.all() and (np.diff(sizes) <= 0).all()
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_array_equal(distances.argmin(axis=1), assignments)
    return distances.min(axis=1)


def test_forward_selection_adds_best_feature_at_each_step(spark, awkward):
    table, vectors = campaign_vectors(awkward)
    train = run_reference_sql_as_pandas(awkward, "campaign_folds", "campaign_id")
    matrix = vectors[table.split == "train"].round(2)
    feature_names = list(table.names[0])
    labels = train.label.to_numpy()
    folds = train.fold_of_5.to_numpy()

    def compute_accuracy(columns, held_out):
        weights = brute_force.fit_logistic_regression(
            matrix[~held_out][:, columns], labels[~held_out], 1.0
        )
        predictions = (
            brute_force.probabilities(matrix[held_out][:, columns], weights) > 0.5
        )
        return np.mean(predictions == labels[held_out])

    steps = modelling.campaign_forward_selection(spark, awkward).collect()
    selected = []
    assert [row.step for row in steps] == list(range(1, 21))
    for row in steps:
        candidates = set(range(len(feature_names))) - set(selected)
        cv_scores = {
            c: np.mean([compute_accuracy([*selected, c], folds == f) for f in range(5)])
            for c in candidates
        }
        selected.append(feature_names.index(row.feature))
        assert row.cv_accuracy == pytest.approx(cv_scores[selected[-1]], abs=0.005)
        assert cv_scores[selected[-1]] >= max(cv_scores.values()) - 0.005
