"""Edge-case rows to add to the source tables. All are synthetic, including the malformed CSV."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources.schemas import MEASUREMENTS, TABLE_SCHEMAS

# The first timestamp falls in New York's DST gap; the second is in ISO week 53 of 2020.
DST_GAP_TIME = datetime(2021, 3, 14, 2, 35, 10, 123456)
NEW_YEAR_SUNDAY = datetime(2021, 1, 3, 23, 59, 59)

EDGE_CASE_NAMES = (
    None,
    "",
    " ",
    "a",
    "b",
    "E",
    "the",
    "street",
    "blue plate",
    "İe",
    "NA",
    "null",
    "#1",
    "\\",
    '"',
    '""',
    ' say "hi", twice ',
    "a\u00a0b\u3000c",
    "line\nbreak",
    "old\r\nbreak",
    "e\n",
    "🎲 é",
)


def write_edge_case_tables(source: str, folder: Path) -> str:
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows, id_column = table.to_pylist(), table.column_names[0]
        template = next(row for row in rows[1:] if None not in row.values())
        first_id = max(row[id_column] for row in rows) + 1
        cases = enumerate(_EDGE_CASE_BUILDERS[name](template), first_id)
        new_rows = [
            {**template, id_column: row_id, **overrides} for row_id, overrides in cases
        ]
        if name in ("sensor_messages", "meter_logs", "campaign_updates"):
            new_rows *= 2
        pq.write_table(
            pa.Table.from_pylist(rows + new_rows, table.schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _reading_cases(_: dict) -> list[dict]:
    cases = [{"date_time": time} for time in (None, DST_GAP_TIME, NEW_YEAR_SUNDAY)]
    cases += [
        {"appliances": usage} for usage in (0.0, -0.0, -10.0, 120.0, 150.0, 151.0)
    ]
    cases += [
        {name: value} for name in MEASUREMENTS[:4] for value in (None, nan, inf, -inf)
    ]
    cases += [{"site_id": -1, "home_id": -1, "appliances": None}]
    cases += [
        {"site_id": -2, "home_id": -2, "appliances": usage} for usage in (10.0, -10.0)
    ]
    cases += [
        {"site_id": -3, "home_id": -3, "appliances": 100.0 + n % 3 * 30}
        for n in range(40)
    ]
    return cases + [{"site_id": -4, "home_id": -10 - n} for n in range(10)]


def _campaign_cases(_: dict) -> list[dict]:
    cases = [{"name": name} for name in EDGE_CASE_NAMES]
    cases += [{"goal": goal} for goal in (None, nan, inf, 100.0, 100.01, 1e9)]
    cases += [{"state": state} for state in (None, "Failed", "failed ", "suspended")]
    cases += [{"backers": backers} for backers in (None, 0, -1, -3)]
    cases += [
        {"main_category": category}
        for category in (None, "", "x", "X", "～", "🎲", "a`b.c'd")
    ]
    cases += [{"launched": time} for time in (None, DST_GAP_TIME, NEW_YEAR_SUNDAY)]
    cases += [
        {"usd_pledged": value, "usd_pledged_real": 5.0} for value in (None, nan, inf)
    ]
    cases += [
        {
            "usd_pledged": nan,
            "usd_pledged_real": -inf,
            "currency": None,
            "country": "NA",
        },
        {"deadline": None, "category": None},
        {"launched": DST_GAP_TIME, "deadline": datetime(2021, 3, 14)},
        {
            "main_category": "instant",
            "launched": DST_GAP_TIME,
            "deadline": DST_GAP_TIME,
        },
        {"main_category": "undated", "launched": None},
    ]
    cases += [{"state": ("failed", "successful")[n % 2]} for n in range(30)]
    return [
        {"state": "failed", "goal": 5000.0, "backers": 8, **overrides}
        for overrides in cases
    ]


def _updates(template: dict) -> list[dict]:
    inserts = [
        {"campaign_id": -n, **overrides}
        for n, overrides in enumerate(_campaign_cases(template), 1)
    ]
    conflicting_updates = [
        {"campaign_id": -1, "exported_at": datetime(2000, 1, 1)},
        {"campaign_id": -2},
    ]
    return inserts + conflicting_updates


def _message_cases(_: dict) -> list[dict]:
    cases = [
        {"sent_at": time}
        for time in (None, DST_GAP_TIME, datetime(1969, 12, 31, 23, 55))
    ]
    cases += [{"sent_at": datetime.min}, {"sent_at": datetime.max}]
    cases += [{"node": node} for node in (None, 0, 10)]
    return cases + [
        {"home_id": -1, "temperature": value, "humidity": 3.0} for value in (nan, inf)
    ]


def _log_cases(_: dict) -> list[dict]:
    cases = [
        {"logged_at": None},
        {"home_id": -2, "station_id": None, "appliances": 500.0},
    ]
    cases += [{"logged_at": DST_GAP_TIME, "station_id": -1, "appliances": 500.0}]
    for home_id, usages in enumerate(
        [(500.0, 20.0), (20.0, 500.0), (500.0, None), (500.0, nan)], 3
    ):
        cases += [{"home_id": -home_id, "appliances": usage} for usage in usages]
    return cases


def _weather_cases(_: dict) -> list[dict]:
    return [
        {"station_id": -1, "observed_at": DST_GAP_TIME, "t_out": t} for t in (3.0, nan)
    ]


def _build_csv_lines(
    record: list[str], field_overrides: dict[int, tuple]
) -> list[dict]:
    valid_line = ",".join(record)
    lines = [
        None,
        "",
        " ",
        valid_line,
        valid_line,
        valid_line + ",",
        valid_line + "\n",
        valid_line[:30],
        "," * (len(record) - 1),
    ]
    for position, values in field_overrides.items():
        lines += [
            ",".join([*record[:position], value, *record[position + 1 :]])
            for value in values
        ]
    return [
        {"file_name": f"odd-{n % 7}.csv", "line_text": line}
        for n, line in enumerate(lines)
    ]


_EDGE_CASE_TIMESTAMPS = (
    "",
    " 2021-03-14 02:30:00 ",
    "2021-02-30 00:00:00",
    "2021-01-01",
    "2021-1-1 00:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01 00:00:60",
    "2021-01-01T00:00:00",
    "0000-01-01 00:00:00",
)
_EDGE_CASE_NUMBERS = (
    "",
    "  ",
    '""',
    '" 7 "',
    ' "7"',
    '"7',
    '7"',
    "+.5",
    "5.",
    ".",
    "1e3",
    "1e999",
    "1e",
    "1d",
    "NaN",
    "Infinity",
    "0x10",
    "٣",
    "\t1",
    '"1\n"',
    '"1,5"',
    str(2**63 - 1),
    str(2**63),
)


def _energy_line_cases(_: dict) -> list[dict]:
    return _build_csv_lines(
        ["2021-01-01 08:20:00", *["20"] * 28],
        {0: _EDGE_CASE_TIMESTAMPS, 1: _EDGE_CASE_NUMBERS, 28: _EDGE_CASE_NUMBERS},
    )


def _campaign_line_cases(_: dict) -> list[dict]:
    record = "7,n,c,m,USD,2020-02-29,5,2020-01-01 10:00:00,1,failed,2,NA,3,4".split(",")
    quoted = ['"' + name.replace('"', '""') + '"' for name in EDGE_CASE_NAMES[1:]]
    return _build_csv_lines(
        record,
        {
            0: _EDGE_CASE_NUMBERS,
            1: (*EDGE_CASE_NAMES[1:], *quoted),
            5: _EDGE_CASE_TIMESTAMPS,
            13: _EDGE_CASE_NUMBERS,
        },
    )


def _embedding_cases(template: dict) -> list[dict]:
    vector = template["embedding"]
    invalid_vectors = [
        None,
        [],
        vector[:-1],
        [0.0] * 64,
        [nan, *vector[1:]],
        [None, *vector[1:]],
    ]
    scaled_duplicates = [
        {"embedding": [2 * x for x in vector], "label": label} for label in (None, 3, 7)
    ]
    return [{"embedding": value} for value in invalid_vectors] + scaled_duplicates


_EDGE_CASE_BUILDERS = {
    "energy_readings": _reading_cases,
    "energy_csv_lines": _energy_line_cases,
    "sensor_messages": _message_cases,
    "meter_logs": _log_cases,
    "weather_reports": _weather_cases,
    "campaigns": _campaign_cases,
    "campaign_updates": _updates,
    "campaign_csv_lines": _campaign_line_cases,
    "embeddings": _embedding_cases,
}
