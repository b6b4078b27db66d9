"""Per-user metrics and the profile attributes used for segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.actions import CTR, LIKE_VIEW_COUNTS, like_view_counts_where
from liftlab.functions.dates import week_start
from liftlab.functions.expressions import exprs, aliased_columns
from liftlab.periods import Period
from liftlab.sources.event_log import event_log, filter_by_groups, filter_user_events

PROFILE_ATTRIBUTES = ("platform", "city", "channel")
USER_METRICS = ("likes", "views", "ctr")


def count_actions(events: DataFrame, *keys: str) -> DataFrame:
    """Count ``likes`` and ``views`` per key. Keys with only other action types get zero counts."""
    return events.groupBy(*keys).agg(*aliased_columns(**LIKE_VIEW_COUNTS))


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add an unrounded ``ctr`` column computed from ``likes`` and ``views``. It is null when there are no views."""
    return counts.withColumns(exprs(ctr=CTR))


def user_ctr(
    events: DataFrame,
    period: Period | None = None,
    groups: Sequence[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute likes, views and click-through rate per user and experiment group. A user in two groups gets two rows."""
    return with_ctr(
        count_actions(
            filter_by_groups(filter_user_events(events, period), groups),
            *by,
            "user_id",
            "exp_group",
        )
    )


def user_history(events: DataFrame, period: Period) -> DataFrame:
    """Summarize activity per experiment group and user, including null keys.

    Event count, active days and first and last time cover the full log. Likes, views and ``ctr`` cover ``period``.
    """
    activity_aggs = aliased_columns(
        events="count(*)",
        active_days="count(DISTINCT day)",
        first_time="min(time)",
        last_time="max(time)",
    )
    period_aggs = aliased_columns(**like_view_counts_where(period.covers()))
    return with_ctr(
        event_log(events)
        .groupBy("exp_group", "user_id")
        .agg(*activity_aggs, *period_aggs)
    )


def compute_weekly_user_ctr(events: DataFrame) -> DataFrame:
    """Compute :func:`user_ctr` for each week of the log, keyed by ``week_start``."""
    return user_ctr(
        event_log(events).withColumns(exprs(week_start=week_start())), by=["week_start"]
    )


def with_profile(
    df: DataFrame, profiles: DataFrame, attributes: Sequence[str] = PROFILE_ATTRIBUTES
) -> DataFrame:
    """Left join user profile attributes, defaulting to ``unknown`` for a missing profile or value.

    ``df`` should already be aggregated to a few rows per user, so that the join has no hot keys.
    """
    joined = df.join(profiles.select("user_id", *attributes), "user_id", "left")
    return joined.select(
        *df.columns,
        *aliased_columns(
            **{name: f"coalesce({name}, 'unknown')" for name in attributes}
        ),
    )
