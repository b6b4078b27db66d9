"""User activity during each registered experiment and in its pre-period.

Events are aggregated by user and day before a single join to the enrolments of all experiments. Each user contributes
one activity row per day to that join, regardless of their event volume or number of experiments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.actions import IS_LIKE, IS_LIKE_OR_VIEW, LIKE_VIEW_COUNTS
from liftlab.functions.expressions import literal, aliased_columns, sum_columns
from liftlab.operators.experiments.register import get_enrolments
from liftlab.operators.metrics.users import with_ctr
from liftlab.operators.skew import join_selective_lookup
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import filter_by_days, filter_user_events

MEMBER_COLUMNS = ("experiment_id", "arm", "user_id", "assigned_at")


def _filter_actions_between(
    events: DataFrame, experiments: DataFrame, start_expr: str, end_expr: str
) -> DataFrame:
    """Filter to likes and views in the experiments' overall date range, with a predicate pushed down to the scan."""
    [(min_day, max_day)] = experiments.selectExpr(
        f"min(unix_date({start_expr}))",
        f"if(bool_or({end_expr} IS NULL), NULL, max(unix_date({end_expr})))",
    ).collect()
    actions = filter_user_events(events).filter(
        f"{IS_LIKE_OR_VIEW} AND day >= date_from_unix_date({literal(min_day)})"
    )
    return (
        actions
        if max_day is None
        else actions.filter(f"day <= date_from_unix_date({max_day})")
    )


def _aggregate_member_activity(
    actions: DataFrame, members: DataFrame, start_expr: str, end_expr: str
) -> DataFrame:
    """Return each member's daily counts and first and last event times, from ``start_expr`` to ``end_expr``."""
    daily_aggs = aliased_columns(
        **LIKE_VIEW_COUNTS, first_time="min(time)", last_time="max(time)"
    )
    member_days = (
        actions.groupBy("user_id", "day").agg(*daily_aggs).join(members, "user_id")
    )
    return member_days.filter(
        f"day >= {start_expr} AND coalesce(day <= {end_expr}, true)"
    )


def compute_member_daily_counts(
    events: DataFrame,
    experiments: DataFrame,
    members: DataFrame,
    pre_period_days: int = 0,
) -> DataFrame:
    """Return partial ``likes`` and ``views`` counts by member and ``day``, which the caller must sum.

    From the experiment's ``first_day`` onwards, only actions at or after assignment count. All actions in the
    preceding ``pre_period_days`` count.
    """
    date_bounds = (
        f"date_sub(first_day, {pre_period_days})",
        "if(last_day < first_day, date_sub(first_day, 1), last_day)",
    )
    actions = _filter_actions_between(events, experiments, *date_bounds)
    member_days = _aggregate_member_activity(actions, members, *date_bounds).filter(
        "day < first_day OR assigned_at <= last_time"
    )
    keys = [*MEMBER_COLUMNS, "first_day", "day"]
    full_day_flag = aliased_columns(
        whole="day < first_day OR assigned_at <= first_time"
    )
    member_days = checkpoint(
        member_days.select(*keys, "likes", "views", *full_day_flag)
    )

    # Re-read individual events only for days on which the assignment falls between the first and last action.
    partial_days = member_days.filter("NOT whole").select(*keys)
    candidate_events = filter_by_days(actions, partial_days).select(
        "user_id", "day", "time", *aliased_columns(likes=f"int({IS_LIKE})")
    )
    partial_day_events = join_selective_lookup(
        candidate_events, partial_days, ["user_id", "day"]
    )
    post_assignment_counts = partial_day_events.filter(
        "time >= assigned_at"
    ).selectExpr(*keys, "likes", "1 - likes AS views")
    return member_days.filter("whole").drop("whole").unionByName(post_assignment_counts)


def _sum_counts_per_member(
    members: DataFrame, counts: DataFrame, *count_columns: str
) -> DataFrame:
    """Sum ``count_columns`` per member, returning 0 for members with no rows in ``counts``."""
    return (
        counts.unionByName(members.select(*MEMBER_COLUMNS), allowMissingColumns=True)
        .groupBy(*MEMBER_COLUMNS)
        .agg(*sum_columns(*count_columns))
    )


def compute_member_totals(members: DataFrame, member_days: DataFrame) -> DataFrame:
    """Return every member's total likes, views and CTR from the output of :func:`compute_member_daily_counts`."""
    return with_ctr(_sum_counts_per_member(members, member_days, "likes", "views"))


def compute_user_metrics(
    events: DataFrame, experiments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return likes, views and CTR per experiment, arm and user, from assignment to the end of the experiment."""
    members = checkpoint(get_enrolments(experiments, assignments))
    return compute_member_totals(
        members, compute_member_daily_counts(events, experiments, members)
    )


def compute_pre_period_metrics(
    events: DataFrame, experiments: DataFrame, members: DataFrame, pre_period_days: int
) -> DataFrame:
    """Return likes, views and CTR for members active in the ``pre_period_days`` before their experiment started."""
    date_bounds = f"date_sub(first_day, {pre_period_days})", "date_sub(first_day, 1)"
    actions = _filter_actions_between(events, experiments, *date_bounds)
    member_days = _aggregate_member_activity(actions, members, *date_bounds)
    return with_ctr(
        member_days.groupBy(*MEMBER_COLUMNS).agg(*sum_columns("likes", "views"))
    )


def compute_pre_post_views(
    events: DataFrame,
    experiments: DataFrame,
    assignments: DataFrame,
    pre_period_days: int,
) -> DataFrame:
    """Return each member's pre-period views as ``x`` and post-assignment views during the experiment as ``y``."""
    members = checkpoint(get_enrolments(experiments, assignments))
    pre_post_columns = aliased_columns(
        x="if(day < first_day, views, 0)", y="if(day < first_day, 0, views)"
    )
    return _sum_counts_per_member(
        members,
        compute_member_daily_counts(
            events, experiments, members, pre_period_days
        ).select(*MEMBER_COLUMNS, *pre_post_columns),
        "x",
        "y",
    )
