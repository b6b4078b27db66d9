"""Data quality checks on each day's loads, to run before relying on any metric."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.actions import IS_LIKE_OR_VIEW
from liftlab.functions.expressions import aliased_columns
from liftlab.sources.schemas import EVENT_COLUMNS, TABLE_COLUMNS, validate_schema

_QUALITY_CHECKS = {
    "no_user": "user_id IS NULL",
    "no_post": "post_id IS NULL",
    "no_action": "action IS NULL",
    "no_time": "time IS NULL",
    "no_group": "exp_group IS NULL",
    "other_actions": f"NOT {IS_LIKE_OR_VIEW}",
    "late_rows": "date(time) < load_day",
}


def audit_loads(events: DataFrame) -> DataFrame:
    """Count rows, nulls, unexpected actions, late-arriving rows and duplicates per load day.

    Duplicates (``repeats``) are the row count minus the distinct events first loaded that day. Counting them this way
    allows map-side aggregation and avoids ranking duplicates with a window function.
    """
    loaded_events = validate_schema(
        events, TABLE_COLUMNS["feed_actions"], "event log"
    ).selectExpr(*EVENT_COLUMNS, "date(loaded_at) AS load_day")
    check_aggs = {
        name: f"count_if({condition})" for name, condition in _QUALITY_CHECKS.items()
    }
    counts = loaded_events.groupBy("load_day").agg(
        *aliased_columns(events="count(*)", **check_aggs)
    )
    first_loads = loaded_events.groupBy(*EVENT_COLUMNS).agg(
        *aliased_columns(load_day="min(load_day)")
    )
    first_load_counts = first_loads.groupBy("load_day").agg(
        *aliased_columns(originals="count(*)")
    )
    duplicate_count = aliased_columns(repeats="events - coalesce(originals, 0)")
    return counts.join(first_load_counts, "load_day", "left").select(
        *counts.columns, *duplicate_count
    )
