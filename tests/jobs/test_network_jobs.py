from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from fitloom.plans.campaigns import networks as campaigns
from tests import brute_force
from tests.jobs.inputs import campaign_vectors


def calibration_outputs(activations):
    for layer, units in enumerate((80, 80, 80, 80, 2), 1):
        i, j = np.ogrid[1 : activations.shape[1] + 1, 1 : units + 1]
        activations = (
            activations @ (2 * np.sin(layer + i * j) / np.sqrt(len(i)))
            + np.cos(layer + j) / 10
        )
        activations = (
            activations if layer == 1 else activations / (1 + np.abs(activations))
        )
    return activations


@pytest.mark.parametrize(
    ("job", "model", "least_auc"),
    [
        (campaigns.campaign_network_study, "tuned", 0.65),
    ],
)
def test_studies_exceed_minimum_auc_on_test_split(
    spark, small, tmp_path, job, model, least_auc
):
    actual = job(spark, small, str(tmp_path)).toArrow().to_pandas()
    assert (
        np.isfinite(actual.score).all()
        and (actual.predicted == (actual.score > 0)).all()
    )
    held_out = actual[(actual.iloc[:, 0] == model) & (actual.split == "test")]
    assert brute_force.auc(held_out.label, held_out.score) > least_auc
    cells = spark.read.parquet(str(tmp_path / "confusion_matrix")).collect()
    assert sum(cell.n_rows for cell in cells) == len(actual)


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (campaigns.campaign_network_sweeps, 29),
    ],
)
def test_sweeps_report_consistent_counts_for_every_setting(
    spark, awkward, job, settings
):
    actual = job(spark, awkward).toArrow().to_pandas()
    assert (
        len(actual)
        == actual.groupby(["parameter", "setting", "split"]).ngroups
        == 2 * settings
    )
    false_negatives = actual.n_positive - actual.true_positives
    n_negative = actual.n_rows - actual.n_positive
    np.testing.assert_allclose(
        actual.error_rate, (false_negatives + actual.false_positives) / actual.n_rows
    )
    fnr_plus_fpr = (
        false_negatives / actual.n_positive + actual.false_positives / n_negative
    )
    np.testing.assert_allclose(actual.auc, 1 - fnr_plus_fpr / 2)
    assert (
        actual[actual.split == "train"].groupby("parameter").auc.nunique() > 1
    ).all()


@pytest.mark.parametrize(
    ("job", "inputs", "size"),
    [
        (campaigns.campaign_network_depth_search, campaign_vectors, 8),
        (campaigns.campaign_network_grid_search, campaign_vectors, 12),
    ],
)
def test_searches_beat_majority_baseline_and_save_best_model(
    spark, small, tmp_path, job, inputs, size
):
    labels = inputs(small)[0].query("split == 'train'").label
    rows = job(spark, small, str(tmp_path)).collect()
    assert [row.n_rows for row in rows] == [len(labels)] * size
    for row in rows:
        accuracies = np.array(row.fold_accuracies)
        assert (row.mean_accuracy, row.std_accuracy) == pytest.approx(
            (accuracies.mean(), accuracies.std())
        )
    best = max(rows, key=lambda row: row.mean_accuracy)
    assert [row for row in rows if row.is_best] == [best]
    assert best.mean_accuracy > labels.value_counts(normalize=True).max()
    assert (tmp_path / "network" / "_SUCCESS").exists()
