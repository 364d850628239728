"""Check that every job with a reference SQL query matches it, including on edge-case rows."""

import numpy as np
import pytest

from fitloom.jobs import all_jobs
from fitloom.plans.energy.assembly import energy_table_assembly
from fitloom.sql_statements import build_job_sql
from tests.tables import assert_tables_equal, run_reference_sql

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if build_job_sql(name)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, awkward, many_partitions, name):
    assert_tables_equal(
        JOBS_WITH_SQL[name](spark, awkward).toArrow(), run_reference_sql(awkward, name)
    )


def test_assembled_readings_match_reference_sql_except_random_columns(spark, awkward):
    first_run, second_run = (
        energy_table_assembly(spark, awkward).toArrow() for _ in range(2)
    )
    assert_tables_equal(
        first_run.drop_columns(["rv1", "rv2"]),
        run_reference_sql(awkward, "assembled_measurements"),
    )
    assert_tables_equal(first_run, second_run)
    assert np.isfinite(first_run["rv1"]).all()
    assert abs(np.corrcoef(first_run["rv1"], first_run["rv2"])[0, 1]) < 0.5
