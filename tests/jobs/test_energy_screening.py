import numpy as np
import pytest

from fitloom.plans.campaigns.profile import category_distinct_approx
from fitloom.plans.energy.patterns import sensor_pca_loadings
from fitloom.plans.energy.spikes import spike_auc_approx
from fitloom.sources.schemas import SENSOR_COLUMNS
from tests import brute_force
from tests.tables import run_sql, run_reference_sql_as_pandas


def load_finite_readings(source):
    return run_reference_sql_as_pandas(source, "dated_readings", "reading_id").replace(
        [np.inf, -np.inf], np.nan
    )


def test_sensor_pca_loadings_match_svd(spark, awkward):
    matrix = load_finite_readings(awkward)[list(SENSOR_COLUMNS)].dropna().to_numpy()
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(matrix) - 1)
    rows = sensor_pca_loadings(spark, awkward).collect()
    assert len(rows) == 6 * 18
    for component, feature, *actual in rows:
        axis = axes[component - 1]
        variance = variances[component - 1]
        loading = axis[SENSOR_COLUMNS.index(feature)] * np.sign(max(axis, key=abs))
        assert actual == pytest.approx([loading, variance, variance / variances.sum()])


def test_approximate_auc_is_within_half_a_percent(spark, small):
    readings = load_finite_readings(small).query("appliances > 0")
    rows = spike_auc_approx(spark, small).collect()
    assert len(rows) == 27
    for feature, n_positive, n_negative, auc in rows:
        valid_readings = readings.dropna(subset=[feature])
        is_spike = valid_readings.appliances > 120
        assert (n_positive, n_negative) == (is_spike.sum(), (~is_spike).sum())
        assert auc == pytest.approx(
            brute_force.auc(is_spike, valid_readings[feature]), abs=0.005
        )


def test_approximate_distinct_counts_are_within_five_percent(spark, awkward):
    exact_counts = run_sql(
        awkward,
        """SELECT main_category, count(*), count(DISTINCT name),
            count(DISTINCT goal) FILTER (isfinite(goal)), count(DISTINCT launched::DATE)
        FROM campaigns WHERE main_category IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    estimates = sorted(category_distinct_approx(spark, awkward).collect())
    for estimate, expected in zip(estimates, exact_counts.to_pylist(), strict=True):
        category, n_rows, *distinct_counts = expected.values()
        assert estimate[:2] == (category, n_rows)
        assert list(estimate[2:]) == pytest.approx(distinct_counts, rel=0.05)
