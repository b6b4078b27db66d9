"""Required columns for each input table, and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

EVENT_COLUMNS = {
    "user_id": "bigint",
    "post_id": "bigint",
    "action": "string",
    "time": "timestamp_ntz",
    "exp_group": "int",
}

TABLE_COLUMNS = {
    "feed_actions": {**EVENT_COLUMNS, "loaded_at": "timestamp_ntz"},
    "action_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "line": "string",
    },
    "feed_users": {
        "user_id": "bigint",
        "platform": "string",
        "city": "string",
        "channel": "string",
    },
    "experiments": {
        "experiment_id": "bigint",
        "first_day": "date",
        "last_day": "date",
        "test_share": "double",
    },
    "assignments": {
        "experiment_id": "bigint",
        "user_id": "bigint",
        "arm": "string",
        "assigned_at": "timestamp_ntz",
    },
    "study_periods": {"period": "string", "first_day": "date", "last_day": "date"},
    "metric_readings": {
        "app_id": "bigint",
        "metric": "string",
        "day": "date",
        "value": "double",
        "reported_at": "timestamp_ntz",
    },
    "impact_requests": {
        "request_id": "bigint",
        "app_id": "bigint",
        "metric": "string",
        "pre_first": "date",
        "pre_last": "date",
        "post_first": "date",
        "post_last": "date",
    },
    "impact_controls": {"request_id": "bigint", "app_id": "bigint"},
}

# Append-only tables, each mapped to the timestamp column that identifies when a row was loaded.
LOAD_TIME_COLUMNS = {
    "feed_actions": "loaded_at",
    "action_lines": "received_at",
    "metric_readings": "reported_at",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for a Spark reader."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def validate_schema(
    df: DataFrame, columns: Mapping[str, str], table_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``columns``, or raise ``SchemaError`` listing every mismatch. No data is read."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]} instead of {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in columns.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
