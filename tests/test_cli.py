import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from fitloom.cli import main
from fitloom.jobs import all_jobs
from fitloom.sources.tables import read_table
from tests.tables import assert_tables_equal, run_reference_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("category_weekly_average", ["result"]),
        ("campaign_encode_new_rows", ["result", "levels", "scaling"]),
        (
            "campaign_clean",
            ["cleaned_campaigns", "state_counts", "missing_before_fill"],
        ),
    ],
)
def test_run_writes_output_once_and_never_overwrites(
    spark, tiny, tmp_path, name, tables
):
    output = tmp_path / "first run"
    args = ["run", name, "--source", tiny, "--output", str(output)]
    main(args)
    with pytest.raises(SystemExit, match="already holds"):
        main(args)
    main([*args, "--resume"])
    assert {path.name for path in output.iterdir()} == set(tables)
    assert_tables_equal(
        spark.read.parquet(str(output / tables[0])).toArrow(),
        run_reference_sql(tiny, name),
    )


def test_cleaning_reports_match_cleaned_row_count(spark, tiny, tmp_path):
    main(["run", "campaign_clean", "--source", tiny, "--output", str(tmp_path)])
    n_cleaned = len(run_reference_sql(tiny, "campaign_clean"))
    state_counts = spark.read.parquet(str(tmp_path / "state_counts")).collect()
    assert (
        sum(row.n_rows for row in state_counts if row.stage == "cleaned") == n_cleaned
    )
    assert (
        spark.read.parquet(str(tmp_path / "missing_before_fill")).first().n_rows
        == n_cleaned
    )


def test_upsert_can_be_rerun_on_existing_table(spark, tiny, tmp_path):
    for _ in range(2):
        main(["run", "campaign_upsert", "--source", tiny, "--output", str(tmp_path)])
    assert [path.name for path in tmp_path.iterdir()] == ["campaigns"]


@pytest.mark.parametrize(
    ("name", "headers", "new_ids"),
    [
        ("campaigns", {"campaign_id": "ID", "usd_pledged": "usd pledged"}, []),
        (
            "energy_readings",
            {"date_time": "Date"},
            ["reading_id", "site_id", "home_id"],
        ),
    ],
)
def test_load_creates_source_table_from_csv_export(
    spark, tiny, tmp_path, name, headers, new_ids
):
    original = pq.read_table(f"{tiny}/{name}.parquet").drop_null().drop_columns(new_ids)
    export = original.rename_columns(headers).append_column("extra", original[0])
    csv.write_csv(export, tmp_path / "export.csv")
    main(
        ["load", name, "--csv", str(tmp_path / "export.csv"), "--source", str(tmp_path)]
    )
    # Empty strings are loaded as null, and the export has no other nulls.
    loaded = read_table(spark, str(tmp_path), name).fillna("").toArrow()
    assert len(loaded[0].unique()) == len(original)
    assert_tables_equal(loaded.drop_columns(new_ids), original)


def test_run_rejects_unsupported_job_option():
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "campaign_clean",
                "--source",
                "a",
                "--output",
                "b",
                "--interval",
                "1 minute",
            ]
        )
