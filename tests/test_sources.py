import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fitloom.session import RowLimitExceededError, collect_bounded, create_local_df
from fitloom.sources.csv import parse_records, scan_by_header, scan_csv, write_csv
from fitloom.sources.exports import read_energy_deliveries
from fitloom.sources.folders import OutputFolder
from fitloom.sources.keyed_table import KeyedTable

TEXT_SCHEMA = dict.fromkeys("abc", "string")


@pytest.fixture(scope="module")
def nasty_rows():
    """Generate rows of random text from characters that commonly break CSV parsers."""
    rng, alphabet = random.Random(0), '""",,\\\n\r \t#a\'é🎲\0\ufeff\uffff'

    def generate_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(6)))

    long_row = -1, '"' * 50_000, "", ""
    return [
        long_row,
        *(
            (row_id, generate_text(), generate_text(), generate_text())
            for row_id in range(5000)
        ),
    ]


def nullify_empty_strings(rows):
    return sorted(
        (row_id, *(field or None for field in fields)) for row_id, *fields in rows
    )


def test_parse_records_round_trips_special_characters(spark, nasty_rows):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [(row_id, to_csv_line(fields)) for row_id, *fields in nasty_rows]
    records_df = parse_records(
        create_local_df(spark, lines, "n int, line_text string"), TEXT_SCHEMA
    )
    parsed_df = records_df.select("n", *TEXT_SCHEMA)
    assert sorted(map(tuple, parsed_df.collect())) == nullify_empty_strings(nasty_rows)


def test_csv_file_round_trips_special_characters(spark, nasty_rows, tmp_path):
    path = str(tmp_path / "export")
    write_csv(
        create_local_df(spark, nasty_rows, "n int, a string, b string, c string"), path
    )
    scanned_df = scan_csv(
        spark, path, {"n": "int", **TEXT_SCHEMA}, multi_line=True, line_end="\n"
    )
    assert sorted(map(tuple, scanned_df.collect())) == nullify_empty_strings(nasty_rows)


def test_scan_csv_infers_schema_and_supports_custom_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "id,usd pledged,name\n1,2.5,café\n2,,\n".encode("latin-1")
    )
    scanned_df = scan_csv(spark, str(tmp_path), encoding="ISO-8859-1")
    assert scanned_df.dtypes == [
        ("id", "int"),
        ("usd pledged", "double"),
        ("name", "string"),
    ]
    assert scanned_df.collect() == [(1, 2.5, "café"), (2, None, None)]


def test_completed_table_is_never_overwritten(spark, tmp_path):
    OutputFolder(spark, str(tmp_path)).write("t", spark.range(3))
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path)).write("t", spark.range(5))
    assert (
        OutputFolder(spark, str(tmp_path), resume=True)
        .write("t", spark.range(5))
        .count()
        == 3
    )


def test_keyed_table_matches_reference_dict_across_upserts_deletes_and_compaction(
    spark, tmp_path
):
    folder = OutputFolder(spark, str(tmp_path))
    table = KeyedTable(folder, {"key": "int", "value": "int"}, ["key"], merge_every=2)
    rng, expected = random.Random(0), {}
    assert table.read().isEmpty()
    for version in range(7):
        changes = {rng.randrange(12): rng.choice([None, version, -1]) for _ in range(6)}
        changes_df = create_local_df(spark, changes.items(), "key int, value int")
        table.upsert(changes_df, version, withdraw=F.isnull("value"))
        table.upsert(changes_df.withColumn("value", F.lit(99)), version)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(table.read_matching(spark.range(12).toDF("key")).collect()) == expected
    assert len(folder.names()) - len(table.obsolete_folders()) == 3
    with pytest.raises(ValueError, match="is at version 6"):
        table.upsert(changes_df, version=0)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(RowLimitExceededError):
        collect_bounded(spark.range(4), 3, "rows")


def test_deliveries_are_parsed_using_per_file_headers(spark, tmp_path):
    files = {
        "a [1].csv": "reading_id,site_id,home_id,date,lights,Lights\n1,1,1,2021-03-14 02:30,5,9",
        "b.csv": 't1,"lights",Date,home_id,site_id,reading_id,note\n,0.1,,2,2,9007199254740993,x\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert dict(scan_by_header(spark, str(tmp_path)).dtypes)["lights"] == "double"
    loaded_df = read_energy_deliveries(spark, {7: str(tmp_path)})
    rows = loaded_df.select(
        "reading_id", "delivery", "date_time", "lights", "t1"
    ).collect()
    assert sorted(rows) == [
        (1, 7, datetime(2021, 3, 14, 2, 30), 5.0, None),
        (9007199254740993, 7, None, 0.1, None),
    ]
    # The date is intentionally invalid.
    (tmp_path / "c.csv").write_text(
        "reading_id,site_id,home_id,date\n3,3,3,2021-02-30 00:00:00\n"
    )
    with pytest.raises(Exception, match="2021-02-30"):
        read_energy_deliveries(spark, {7: str(tmp_path)}).collect()
