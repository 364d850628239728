"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from fitloom.sources.schemas import TABLE_SCHEMAS
from fitloom.sql_statements import build_job_sql


def run_sql(source: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def run_reference_sql(source: str, job_name: str) -> pa.Table:
    """Run the reference SQL for ``job_name`` and return the result."""
    return run_sql(source, build_job_sql(job_name))


def run_reference_sql_as_pandas(
    source: str, job_name: str, sort_key: str | list[str]
) -> pd.DataFrame:
    return (
        run_reference_sql(source, job_name)
        .to_pandas()
        .sort_values(sort_key, ignore_index=True)
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types, nulls and values match, with a 1e-9 tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    key_mask = [
        not (pa.types.is_floating(t) or pa.types.is_nested(t))
        for t in actual.schema.types
    ]
    sort_keys = [
        (name, "ascending")
        for name, is_key in zip(actual.column_names, key_mask)
        if is_key
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_list(
            actual_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert not (
                mismatches := [pair for pair in pairs if pair[0] != pair[1]][:5]
            ), (name, mismatches)
