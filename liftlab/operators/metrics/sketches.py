"""Sketch-based approximate distinct counts and percentiles, for when an exact count or sort is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, literal, aliased_columns, explode_rows
from liftlab.periods import Period
from liftlab.sources.event_log import filter_user_events

# A theta sketch keeps the 2^14 smallest hashes (about 100 KB). It is exact up to that many users and has a standard
# error of 0.8% beyond. Unlike HyperLogLog, its estimate depends only on the set of users, not on the input order.
_LG_NOMINAL_ENTRIES = 14


def build_daily_user_sketches(
    events: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return one row per day with the exact count of events that have a user and a theta sketch of those users."""
    aggs = aliased_columns(
        events="count(*)",
        user_sketch=f"theta_sketch_agg(user_id, {_LG_NOMINAL_ENTRIES})",
    )
    return filter_user_events(events, period).groupBy("day").agg(*aggs)


def distinct_users_agg(sketch_col: str = "user_sketch") -> str:
    """Return a SQL aggregate that merges daily sketches and estimates their distinct user count."""
    return (
        f"theta_sketch_estimate(theta_union_agg({sketch_col}, {_LG_NOMINAL_ENTRIES}))"
    )


def estimate_rolling_users(
    sketches: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate ``users_<n>d``, the distinct users in the trailing ``n`` calendar days, for each day with a sketch."""
    exploded = sketches.withColumns(
        exprs(age=f"explode(sequence(0, {max(windows) - 1}))")
    )
    estimates = {
        f"users_{days}d": distinct_users_agg(f"if(age < {days}, user_sketch, NULL)")
        for days in windows
    }
    grouped = exploded.groupBy(*aliased_columns(day="date_add(day, age)"))
    return grouped.agg(
        *aliased_columns(events="sum(if(age = 0, events, NULL))", **estimates)
    ).filter("events IS NOT NULL")


def approximate_percentiles(
    df: DataFrame, value_col: str, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Approximate the percentiles of ``value_col`` to within 0.01% rank error.

    Return one row per key and ``pct``, with the number of non-null values in ``users``.
    """
    quantiles = literal([pct / 100 for pct in percentiles])
    aggs = aliased_columns(
        users="count(*)", points=f"percentile_approx({value_col}, {quantiles}, 10000)"
    )
    percentile_rows = [
        {"pct": literal(pct), "users": "users", value_col: f"points[{index}]"}
        for index, pct in enumerate(percentiles)
    ]
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by)
        .agg(*aggs)
        .select(*by, explode_rows(percentile_rows))
    )
