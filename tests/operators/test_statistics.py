"""Tests for correlation, classification metrics and clustering metrics."""

import math

import numpy as np
import pandas as pd
import pytest

from fitloom.operators import metrics
from fitloom.session import create_local_df
from tests import brute_force

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_roc_auc_and_curve_match_brute_force_auc(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=3000)
    scores = np.maximum(rng.normal(labels).round(2), 0)
    sites = rng.choice(2, 3000, p=[0.9, 0.1])
    pdf = pd.DataFrame({"site": sites, "label": labels, "score": scores})
    df = spark.createDataFrame(pdf).union(spark.sql("SELECT 2, 1, 0.5D"))
    expected = {
        n: brute_force.auc(labels[sites == n], scores[sites == n]) for n in (0, 1)
    }
    auc_by_site = dict(metrics.roc_auc(df, by=["site"]).select("site", "auc").collect())
    assert auc_by_site == pytest.approx({**expected, 2: None})
    curves = metrics.roc_curve(df, by=["site"]).orderBy("point").toArrow().to_pandas()
    assert set(curves.site) == {0, 1}
    for site, curve in curves.groupby("site"):
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(expected[site])
        np.testing.assert_allclose(curve.auc, expected[site])


def test_confusion_matrix_includes_zero_count_cells(spark):
    df = create_local_df(
        spark, [(0, 0), (2, 1), (2, 2), (1, None)], "label int, predicted int"
    )
    cells = metrics.confusion_matrix(df, classes=[0, 1, 2]).collect()
    assert [cell.n_rows for cell in cells] == [1, 0, 0, 0, 0, 0, 0, 1, 1]
    assert cells[0].accuracy == pytest.approx(2 / 3)
