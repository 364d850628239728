"""Tests that jobs recover on restart after being interrupted between writes or mid-write."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom.jobs import all_jobs
from fitloom.sources.folders import OutputFolder
from fitloom.sources.schemas import TABLE_SCHEMAS
from fitloom.streaming.readings import stream_spike_scoring
from tests.tables import assert_tables_equal, run_reference_sql


def deliver_in_batches(source, folder, name, n_batches=3):
    """Write table ``name`` to ``folder`` in shuffled batches, yielding the ID of each batch.

    The other source tables are symlinked into ``folder``.
    """
    for other_name in TABLE_SCHEMAS.keys() - {name}:
        (folder / f"{other_name}.parquet").symlink_to(f"{source}/{other_name}.parquet")
    (folder / f"{name}.parquet").mkdir()
    table = pq.read_table(f"{source}/{name}.parquet")
    shuffled_indices = np.random.default_rng(0).permutation(len(table))
    for batch_id, indices in enumerate(np.array_split(shuffled_indices, n_batches)):
        pq.write_table(
            table.take(indices), folder / f"{name}.parquet" / f"part-{batch_id}.parquet"
        )
        yield batch_id


def inject_write_failure(monkeypatch, table):
    """Make writes to ``table`` fail, leaving data files without a ``_SUCCESS`` marker."""
    original_write = OutputFolder.write

    def failing_write(folder, name, df):
        if table not in folder.path(name).split("/"):
            return original_write(folder, name, df)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(folder.path(name))
        raise OSError("stopped for the test")

    monkeypatch.setattr(OutputFolder, "write", failing_write)


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "feed", "written_last"),
    [
        ("stream_energy_features", "energy_readings", None),
        ("stream_target_correlation", "energy_readings", "correlations"),
        ("stream_sensor_means", "sensor_messages", "seen_messages"),
        ("stream_meter_spike_alerts", "meter_logs", "latest_logs"),
        ("stream_weekly_competition", "campaign_updates", "current_campaigns"),
        ("campaign_upsert", "campaign_updates", "campaigns"),
    ],
)
def test_results_are_unaffected_by_arrival_order_and_restarts(
    spark, awkward, tmp_path, monkeypatch, name, feed, written_last
):
    job = all_jobs()[name]
    folders = (str(tmp_path), str(tmp_path / "output"))
    for batch_id in deliver_in_batches(awkward, tmp_path, feed):
        if batch_id == 1 and written_last:
            with monkeypatch.context() as patch, pytest.raises(
                (OSError, StreamingQueryException)
            ):
                inject_write_failure(patch, written_last)
                job(spark, *folders)
        else:
            result = job(spark, *folders)
        if batch_id == 0 and name.startswith("stream"):
            delete_last_commit(tmp_path / "output")
            job(spark, *folders)
    assert_tables_equal(result.toArrow(), run_reference_sql(awkward, name))


def test_scoring_resumes_after_restarts_and_scores_each_line_exactly_once(
    spark, awkward, tmp_path
):
    for _ in deliver_in_batches(awkward, tmp_path, "energy_csv_lines"):
        result = stream_spike_scoring(spark, str(tmp_path), str(tmp_path / "output"))
        delete_last_commit(tmp_path / "output")
    assert_tables_equal(
        result.toArrow(), stream_spike_scoring(spark, awkward).toArrow()
    )
