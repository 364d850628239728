import numpy as np
import pytest
from fitloom.plans.energy.features import ONE_HOT_FEATURES
from fitloom.sql_statements import build_job_sql
from fitloom.streaming.readings import stream_spike_scoring
from tests import brute_force
from tests.jobs.inputs import to_sorted_pandas
from tests.tables import run_sql, run_reference_sql_as_pandas


@pytest.fixture(scope="module")
def rows(awkward):
    time_of_day_codes = run_reference_sql_as_pandas(
        awkward, "energy_features", "reading_id"
    ).time_of_day_encoded
    features = run_reference_sql_as_pandas(
        awkward, "energy_one_hot_table", "reading_id"
    )
    split = run_reference_sql_as_pandas(awkward, "spike_stratified_split", "reading_id")
    return split.merge(features.assign(time_of_day_encoded=time_of_day_codes))


def predict_probabilities(rows, features=ONE_HOT_FEATURES, alpha=0.01, of=None):
    train = rows[rows.split == "train"]
    feature_matrix = train[list(features)].to_numpy(float)
    weights = brute_force.fit_logistic_regression(
        feature_matrix, train.label.to_numpy(), alpha * len(train)
    )
    rows_to_score = rows if of is None else of
    return brute_force.probabilities(
        rows_to_score[list(features)].to_numpy(float), weights
    )


def test_stream_scores_valid_lines_and_quarantines_invalid_lines(
    spark, awkward, rows, tmp_path
):
    query = f"""
        WITH energy_readings AS (
            SELECT line_id AS reading_id, * FROM ({build_job_sql("energy_csv_ingest")})
            WHERE status = 'ok'
        )
        SELECT * FROM ({build_job_sql("energy_one_hot_table")}) ORDER BY reading_id"""
    ingested_rows = run_sql(awkward, query).to_pandas()
    complete_rows = ingested_rows.dropna(subset=list(ONE_HOT_FEATURES))
    expected = predict_probabilities(rows, of=complete_rows)
    for _ in range(2):
        scored = to_sorted_pandas(
            stream_spike_scoring(spark, awkward, str(tmp_path)), "line_id"
        )
        assert scored.line_id.tolist() == ingested_rows.reading_id.tolist()
        assert scored.alert.dropna().index.equals(complete_rows.index)
        np.testing.assert_allclose(scored.probability.dropna(), expected, rtol=1e-6)
    quarantined_df = spark.read.parquet(str(tmp_path / "scored_lines")).filter(
        "status != 'ok'"
    )
    statuses = run_reference_sql_as_pandas(
        awkward, "energy_csv_ingest", "line_id"
    ).status
    assert (
        quarantined_df.filter("line_text IS NOT NULL").count()
        == (statuses != "ok").sum()
    )
