"""Column names and types of the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from fitloom.functions.sql_text import quoted

Schema = Mapping[str, str]

SENSOR_NODES = tuple(range(1, 10))
SENSOR_COLUMNS = tuple(
    name for node in SENSOR_NODES for name in (f"t{node}", f"rh_{node}")
)
WEATHER_COLUMNS = (
    "t_out",
    "press_mm_hg",
    "rh_out",
    "windspeed",
    "visibility",
    "tdewpoint",
)
RANDOM_CONTROLS = ("rv1", "rv2")
PREDICTORS = ("lights", *SENSOR_COLUMNS, *WEATHER_COLUMNS, *RANDOM_CONTROLS)
TARGET = "appliances"
MEASUREMENTS = (TARGET, *PREDICTORS)

ENERGY_SCHEMA: Schema = {
    "date_time": "timestamp_ntz",
    **dict.fromkeys(MEASUREMENTS, "double"),
}

CAMPAIGN_SCHEMA: Schema = {
    "campaign_id": "bigint",
    "name": "string",
    "category": "string",
    "main_category": "string",
    "currency": "string",
    "deadline": "timestamp_ntz",
    "goal": "double",
    "launched": "timestamp_ntz",
    "pledged": "double",
    "state": "string",
    "backers": "bigint",
    "country": "string",
    "usd_pledged": "double",
    "usd_pledged_real": "double",
}

_TEXT_LINES_SCHEMA: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "line_text": "string",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "energy_readings": {
        "reading_id": "bigint",
        "site_id": "bigint",
        "home_id": "bigint",
        **ENERGY_SCHEMA,
    },
    "energy_csv_lines": _TEXT_LINES_SCHEMA,
    "sensor_messages": {
        "message_id": "bigint",
        "home_id": "bigint",
        "node": "int",
        "sent_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "temperature": "double",
        "humidity": "double",
    },
    "meter_logs": {
        "log_id": "bigint",
        "home_id": "bigint",
        "station_id": "bigint",
        "logged_at": "timestamp_ntz",
        "appliances": "double",
        "lights": "double",
    },
    "weather_reports": {
        "report_id": "bigint",
        "station_id": "bigint",
        "observed_at": "timestamp_ntz",
        **dict.fromkeys(WEATHER_COLUMNS, "double"),
    },
    "campaigns": CAMPAIGN_SCHEMA,
    "campaign_updates": {
        "update_id": "bigint",
        "exported_at": "timestamp_ntz",
        **CAMPAIGN_SCHEMA,
    },
    "campaign_csv_lines": _TEXT_LINES_SCHEMA,
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
