"""Tests for models that are saved with their preprocessing and used to score raw rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.plans.campaigns.scoring import campaign_outcome_scoring
from fitloom.plans.energy import scoring
from fitloom.plans.energy.assembly import FEEDS
from fitloom.plans.energy.scoring import SpikeModel, spike_new_home_scoring
from fitloom.sources.folders import OutputFolder
from fitloom.sources.schemas import MEASUREMENTS
from fitloom.sql_statements import build_job_sql
from tests import brute_force
from tests.jobs.inputs import load_campaign_points_in_hundredths, to_sorted_pandas
from tests.tables import run_sql, run_reference_sql_as_pandas


def test_saved_classifier_scores_campaigns_without_training_data(
    spark, awkward, tmp_path
):
    actual = to_sorted_pandas(
        campaign_outcome_scoring(spark, awkward, f"{tmp_path}/fit"), "campaign_id"
    )
    upserted = run_reference_sql_as_pandas(awkward, "campaign_upsert", "campaign_id")
    assert actual[["campaign_id", "origin"]].equals(upserted[["campaign_id", "origin"]])
    assert (actual.predicted == (actual.score > 0.5))[actual.score.notna()].all()

    campaigns, points = load_campaign_points_in_hundredths(awkward)
    train = campaigns[campaigns.split == "train"]
    scores = actual.set_index("campaign_id").score
    is_unchanged = campaigns.campaign_id.isin(
        actual.campaign_id[actual.origin == "kept"]
    )
    for campaign_id, point in zip(
        campaigns.campaign_id[is_unchanged], points[is_unchanged]
    ):
        distances = brute_force.compute_distances(
            point, points[train.index], "manhattan"
        )
        neighbors = brute_force.nearest(distances, train.campaign_id.to_numpy(), 20)
        assert scores[campaign_id] == train.label.to_numpy()[neighbors].mean()

    known_id = campaigns.campaign_id[is_unchanged].iloc[0]
    raw = pq.read_table(f"{awkward}/campaigns.parquet")
    (original,) = (row for row in raw.to_pylist() if row["campaign_id"] == known_id)
    future_dates = {
        name: original[name].replace(year=2048) for name in ("launched", "deadline")
    }
    changes = [
        {"state": "live"},
        future_dates,
        {"main_category": "Unheard of"},
        {"goal": float("nan")},
    ]
    rows = [
        {**original, **change, "campaign_id": n} for n, change in enumerate(changes)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, raw.schema), tmp_path / "campaigns.parquet"
    )
    updates = pq.read_schema(f"{awkward}/campaign_updates.parquet").empty_table()
    pq.write_table(updates, tmp_path / "campaign_updates.parquet")
    rescored = campaign_outcome_scoring(
        spark, str(tmp_path), model=f"{tmp_path}/fit/model"
    )
    rescored = to_sorted_pandas(rescored, "campaign_id").score
    assert rescored[0] == scores[known_id] and rescored.notna().tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_saved_network_scores_new_homes_without_training_data(spark, small, tmp_path):
    sort_keys = "home_id", "date_time"
    actual = to_sorted_pandas(
        spike_new_home_scoring(spark, small, f"{tmp_path}/fit"), *sort_keys
    )
    query = f"""
        WITH energy_readings AS (
            SELECT row_number() OVER (ORDER BY home_id, date_time) AS reading_id, *
            FROM ({build_job_sql("assembled_measurements")})
        )
        SELECT * FROM energy_readings NATURAL JOIN ({build_job_sql("energy_features")})
        ORDER BY reading_id"""
    model = SpikeModel.load(OutputFolder(spark, f"{tmp_path}/fit/model"))
    columns, means, stddevs = vars(model.scaling).values()
    readings = run_sql(small, query).to_pandas().assign(rv2=means[columns.index("rv2")])
    expected = model.network.margin(
        (readings[columns].to_numpy(float) - means) / stddevs
    )
    np.testing.assert_allclose(actual.score, expected, atol=1e-9)
    labelled = actual.dropna()
    assert brute_force.auc(labelled.label, labelled.score) > 0.6

    for name in FEEDS:
        (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    rescored = spike_new_home_scoring(
        spark, str(tmp_path), model=f"{tmp_path}/fit/model"
    )
    np.testing.assert_allclose(
        to_sorted_pandas(rescored, *sort_keys).score, actual.score
    )


def test_training_does_not_recompute_feature_vectors_per_scan(
    spark, tmp_path, monkeypatch
):
    # The readings are synthetic test data.
    timestamp_expr = (
        "timestamp_ntz'2016-01-01' + make_dt_interval(0, int(id)) AS date_time"
    )
    value_exprs = (
        f"120 + 100 * sin(id * {n}) AS {name}" for n, name in enumerate(MEASUREMENTS, 1)
    )
    spark.range(100).selectExpr(
        "id AS reading_id", timestamp_expr, *value_exprs
    ).write.parquet(f"{tmp_path}/raw")
    readings = spark.read.parquet(f"{tmp_path}/raw")
    calls = []
    original_fit = scoring.fit_networks

    def fit_spy(train_df, *args):
        calls.append(
            (train_df.count(), set(train_df.inputFiles()) & set(readings.inputFiles()))
        )
        return original_fit(train_df, *args)

    monkeypatch.setattr(scoring, "fit_networks", fit_spy)
    folder = OutputFolder(spark, f"{tmp_path}/model")
    scoring.save_spike_model(readings, folder, replace(scoring.TUNED, epochs=1))
    assert calls == [(70, set())]
