"""The daily table of audience, engagement and new posts, whole and broken down."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.actions import CTR
from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    explode_rows,
    over_clause,
    sum_columns,
)
from liftlab.functions.ratios import rounded_ratio
from liftlab.operators.metrics.posts import get_new_posts
from liftlab.operators.metrics.users import (
    PROFILE_ATTRIBUTES,
    count_actions,
    with_profile,
)
from liftlab.periods import Period, filter_to_period
from liftlab.sources.event_log import filter_dated_events

DAILY_COLUMNS = {
    "day": "date",
    "dau": "bigint",
    "likes": "bigint",
    "views": "bigint",
    "ctr": "double",
    "avg_likes": "double",
    "avg_views": "double",
    "new_posts": "bigint",
}
DAILY_METRICS = tuple(DAILY_COLUMNS)[1:]

# Aggregates over user days.
_ACTIVITY_AGGS = {"dau": "count(user_id)", "likes": "sum(likes)", "views": "sum(views)"}
_RATIO_EXPRS = {
    "ctr": rounded_ratio("likes", "views"),
    "avg_likes": rounded_ratio("likes", "dau"),
    "avg_views": rounded_ratio("views", "dau"),
}


def user_days(
    events: DataFrame, period: Period | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Likes and views per day and user. The events without a user form one more row, which ``dau`` leaves out."""
    return count_actions(filter_dated_events(events, period), *by, "day", "user_id")


def build_daily_table(totals: DataFrame) -> DataFrame:
    """The day and its seven metrics, from ``dau``, ``likes``, ``views`` and ``new_posts``."""
    return totals.select(
        "day", *_ACTIVITY_AGGS, *aliased_columns(**_RATIO_EXPRS), "new_posts"
    )


def _compute_metrics_for_all_days(
    events: DataFrame, period: Period | None
) -> DataFrame:
    """The daily table, in which the days outside ``period`` have only their new posts."""
    both = user_days(events, period).unionByName(
        get_new_posts(events), allowMissingColumns=True
    )
    return build_daily_table(
        both.groupBy("day").agg(
            *aliased_columns(**_ACTIVITY_AGGS), *sum_columns("new_posts")
        )
    )


def daily_metrics(
    events: DataFrame, period: Period | None = None, keep_empty_days: bool = False
) -> DataFrame:
    """One row per day: active users, likes, views, their three ratios to three places, and new posts.

    A post is new on the day of its earliest event in all of ``events``, whatever the period. Days without a new
    post are left out unless ``keep_empty_days`` is set.
    """
    days = filter_to_period(_compute_metrics_for_all_days(events, period), period)
    return days if keep_empty_days else days.filter("new_posts > 0")


def compute_daily_history(events: DataFrame, period: Period | None = None) -> DataFrame:
    """:func:`daily_metrics` for every day with events, and ``total_posts``, the posts seen up to and on that day."""
    total_posts = exprs(total_posts=f"sum(new_posts) {over_clause(order='day')}")
    return filter_to_period(
        _compute_metrics_for_all_days(events, period).withColumns(total_posts), period
    )


def get_earliest_days(daily: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` earliest rows of a daily table, numbered from 1."""
    return (
        daily.orderBy("day")
        .limit(count)
        .select(
            *aliased_columns(position=f"row_number() {over_clause(order='day')}"), "*"
        )
    )


def aggregate_daily_activity(
    days: DataFrame, by: Sequence[str], **more: str
) -> DataFrame:
    """The six metrics other than new posts, and ``more`` aggregates, of :func:`user_days` per key and day."""
    totals = days.groupBy(*by, "day").agg(*aliased_columns(**_ACTIVITY_AGGS, **more))
    return totals.select(
        *by, "day", *_ACTIVITY_AGGS, *aliased_columns(**_RATIO_EXPRS), *more
    )


def compute_daily_metrics_by_group(
    events: DataFrame, period: Period | None = None
) -> DataFrame:
    """Each experiment group's days. ``ctr`` pools all its views; ``mean_user_ctr`` gives every user equal weight."""
    days = user_days(events, period, by=["exp_group"]).filter("exp_group IS NOT NULL")
    return aggregate_daily_activity(
        days,
        ["exp_group"],
        mean_user_ctr=f"avg({CTR}) FILTER (WHERE user_id IS NOT NULL)",
    )


def compute_daily_metrics_by_segment(
    events: DataFrame,
    profiles: DataFrame,
    period: Period | None = None,
    attributes: Sequence[str] = PROFILE_ATTRIBUTES,
) -> DataFrame:
    """The days of every segment of each attribute, beside the overall figures under ``all``."""
    segments = [{"attribute": literal(name), "segment": name} for name in attributes]
    everyone = {"attribute": "'all'", "segment": "'all'"}
    days = with_profile(user_days(events, period), profiles, attributes)
    return aggregate_daily_activity(
        days.select("*", explode_rows([*segments, everyone])), ["attribute", "segment"]
    )
