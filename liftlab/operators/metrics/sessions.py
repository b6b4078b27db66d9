"""Sessionization of user events by inactivity gap, and daily session statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.actions import LIKE_VIEW_COUNTS
from liftlab.functions.dates import seconds_between
from liftlab.functions.expressions import (
    exprs,
    aliased_columns,
    over_clause,
    sum_columns,
)
from liftlab.functions.ratios import ratio
from liftlab.operators.ordered import compute_medians
from liftlab.sources.event_log import filter_user_events

DEFAULT_GAP_SECONDS = 30 * 60


def sessionize(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Return one row per session: ``user_id``, start ``day``, first and last time, ``seconds``, likes and views.

    A session ends after more than ``gap_seconds`` of inactivity. Sessions can span midnight.

    A time bucket of ``gap_seconds`` cannot contain a session boundary, so events are pre-aggregated by bucket on the
    map side and only the buckets are sorted per user. This limits skew: a user's bucket count is bounded by the time
    range, regardless of their event volume.
    """
    if gap_seconds < 1:
        raise ValueError("the gap that ends a session must be at least a second")
    bucket_key = aliased_columns(slot=f"floor(unix_timestamp(time) / {gap_seconds})")
    time_aggs = aliased_columns(first_time="min(time)", last_time="max(time)")
    buckets = (
        filter_user_events(events)
        .groupBy("user_id", "day", *bucket_key)
        .agg(*time_aggs, *aliased_columns(**LIKE_VIEW_COUNTS))
    )

    user_window = over_clause(["user_id"], "first_time")
    return (
        buckets.withColumns(
            exprs(
                opens=f"first_time - lag(last_time) {user_window} > INTERVAL {gap_seconds} SECONDS"
            )
        )
        .withColumns(exprs(session=f"count_if(opens) {user_window}"))
        .groupBy("user_id", "session")
        .agg(
            *aliased_columns(
                day="min(day)", first_time="min(first_time)", last_time="max(last_time)"
            ),
            *sum_columns("likes", "views"),
        )
        .withColumns(exprs(seconds=seconds_between("first_time", "last_time")))
        .select(
            "user_id", "day", "first_time", "last_time", "seconds", "likes", "views"
        )
    )


def compute_daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Compute session count, depth and duration per start day.

    ``sessions`` is the output of :func:`sessionize` and is read twice.
    """
    aggs = aliased_columns(
        sessions="count(*)",
        users="count(DISTINCT user_id)",
        likes="sum(likes)",
        views="sum(views)",
        liked_sessions="count_if(likes > 0)",
        views_per_session=ratio("sum(views)", "count(*)"),
        mean_seconds="avg(seconds)",
    )
    return (
        sessions.groupBy("day")
        .agg(*aggs)
        .join(compute_medians(sessions, "seconds", ["day"]), "day")
    )
