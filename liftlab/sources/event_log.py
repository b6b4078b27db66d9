"""Event log preparation for the operators: schema validation, the ``day`` column, and date and group filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftlab.functions.dates import to_local_time
from liftlab.functions.expressions import is_in, literal
from liftlab.periods import Period
from liftlab.sources.schemas import EVENT_COLUMNS, validate_schema


def event_log(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Validate the five event columns and add ``day``, the date of ``time``.

    A timezone-aware ``time`` is converted to local time in ``zone``. An existing ``day`` column of type date, as in
    the event tables written by this package, is preserved so that date filters can prune partitions.
    """
    dtypes = dict(events.dtypes)
    if dtypes.get("time") == "timestamp":
        events = events.withColumn("time", expr(to_local_time(zone, "time")))
    validate_schema(events, EVENT_COLUMNS, "event log")
    return (
        events
        if dtypes.get("day") == "date"
        else events.withColumn("day", expr("date(time)"))
    )


def filter_dated_events(events: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the events in ``period``, or all events with a non-null ``time`` if no period is given."""
    return event_log(events).filter(period.covers() if period else "time IS NOT NULL")


def filter_by_days(events: DataFrame, days_df: DataFrame) -> DataFrame:
    """Return the events whose ``day``, which may be null, occurs in ``days_df``, using predicate pushdown."""
    days = {day for (day,) in days_df.select("day").distinct().collect()}
    dates = sorted(days - {None})
    conditions = ["day IS NULL" if None in days else "false"]
    if dates:
        conditions.append(
            f"day >= {literal(dates[0])} AND day <= {literal(dates[-1])} AND {is_in('day', dates)}"
        )
    return event_log(events).filter(" OR ".join(conditions))


def filter_user_events(events: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the dated events with a non-null ``user_id``."""
    return filter_dated_events(events, period).filter("user_id IS NOT NULL")


def filter_post_events(events: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the dated events with a non-null ``post_id``."""
    return filter_dated_events(events, period).filter("post_id IS NOT NULL")


def filter_by_groups(df: DataFrame, groups: Sequence[int] | None = None) -> DataFrame:
    """Return the rows in the given experiment groups, or by default all rows with a non-null ``exp_group``."""
    return df.filter(
        "exp_group IS NOT NULL" if groups is None else is_in("exp_group", groups)
    )
