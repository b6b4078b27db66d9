"""Daily time series from raw metric readings, which may be late, duplicated, revised or missing a usable value."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.expressions import is_finite, aliased_columns
from liftlab.periods import Period
from liftlab.sources.schemas import TABLE_COLUMNS, validate_schema

SERIES_KEYS = ("app_id", "metric")
IS_USABLE = is_finite("value")


def _build_usable_predicate(readings: DataFrame, period: Period | None) -> str:
    validate_schema(readings, TABLE_COLUMNS["metric_readings"], "metric readings")
    return f"{period.covers()} AND {IS_USABLE}" if period else IS_USABLE


def _latest(readings: DataFrame) -> DataFrame:
    latest_df = readings.groupBy(*SERIES_KEYS, "day").agg(
        *aliased_columns(latest="max(struct(reported_at, value))")
    )
    return latest_df.select(*SERIES_KEYS, "day", "latest.value", "latest.reported_at")


def get_daily_values(readings: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the latest finite value for each series and day, breaking ties by the largest value."""
    return _latest(readings.filter(_build_usable_predicate(readings, period)))


def get_all_series_daily_values(
    readings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Like :func:`get_daily_values`, but collapse each series' excluded readings into a row with null day and value.

    This lets callers report series that have no usable readings without a second scan.
    """
    is_usable = _build_usable_predicate(readings, period)
    masked_columns = aliased_columns(
        day=f"if({is_usable}, day, NULL)", value=f"if({is_usable}, value, NULL)"
    )
    return _latest(readings.select(*SERIES_KEYS, "reported_at", *masked_columns))
