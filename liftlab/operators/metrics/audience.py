"""User acquisition, retention and churn metrics that help separate audience growth from a campaign's effect."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame

from liftlab.functions.actions import CTR, LIKE_VIEW_COUNTS
from liftlab.functions.dates import week_start
from liftlab.functions.expressions import (
    exprs,
    literal,
    create_single_row_df,
    aliased_columns,
    explode_rows,
    over_clause,
    sum_columns,
)
from liftlab.functions.ratios import percentage, ratio
from liftlab.operators.metrics.daily import user_days
from liftlab.operators.metrics.posts import get_new_posts
from liftlab.operators.metrics.users import with_profile
from liftlab.periods import Period
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import filter_user_events


def compute_user_visits(events: DataFrame) -> DataFrame:
    """Aggregate the full log by user and day, adding the user's previous active day (``previous_day``, null if none)."""
    return user_days(events).withColumns(
        exprs(previous_day=f"lag(day) {over_clause(['user_id'], 'day')}")
    )


def count_new_and_returning_users(events: DataFrame, lapse_days: int = 7) -> DataFrame:
    """Split daily active users into new, retained (active within the last ``lapse_days``) and reactivated users."""
    days_since_active = "datediff(day, previous_day)"
    user_counts = aliased_columns(
        dau="count(*)",
        new_users="count_if(previous_day IS NULL)",
        retained_users=f"count_if({days_since_active} <= {lapse_days})",
        revived_users=f"count_if({days_since_active} > {lapse_days})",
    )
    daily = (
        compute_user_visits(filter_user_events(events)).groupBy("day").agg(*user_counts)
    )
    return daily.withColumns(
        exprs(total_users=f"sum(new_users) {over_clause(order='day')}")
    )


def _explode_period_days(periods: DataFrame, activity: DataFrame) -> DataFrame:
    """Explode each period into one row per ``day``, clipped to the date range of ``activity``.

    A period with no days in that range keeps a single row with a null ``day``.
    """
    [(earliest, latest)] = activity.selectExpr(
        "min(unix_date(day))", "max(unix_date(day))"
    ).collect()
    first = f"greatest(first_day, date_from_unix_date({earliest or 0}))"
    last = f"least(last_day, date_from_unix_date({latest or 0}))"
    return periods.withColumns(
        exprs(
            day=f"explode_outer(if({first} <= {last}, sequence({first}, {last}), NULL))"
        )
    )


def compute_period_metrics(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute active days, distinct users, likes, views and new posts per period. A null ``last_day`` is open-ended.

    Each user is counted on their first active day in a period, i.e. when ``previous_day`` is null or precedes the
    period. This lets the log be pre-aggregated to one row per (``day``, ``previous_day``) before the join, so
    overlapping periods never duplicate raw events.
    """
    sum_aggs = sum_columns("likes", "views", "new_posts")
    combined = compute_user_visits(events).unionByName(
        get_new_posts(events), allowMissingColumns=True
    )
    activity = checkpoint(
        combined.groupBy("day", "previous_day").agg(
            *aliased_columns(users="count(user_id)"), *sum_aggs
        )
    )

    audience_aggs = aliased_columns(
        active_days="count(DISTINCT if(users IS NULL, NULL, day))",
        users="coalesce(sum(if(previous_day >= first_day, 0, users)), 0)",
    )
    totals = (
        _explode_period_days(periods, activity)
        .join(activity, "day", "left")
        .groupBy("period")
        .agg(*audience_aggs, *sum_aggs)
    )
    return totals.select(
        "period",
        "active_days",
        "users",
        "likes",
        "views",
        *aliased_columns(ctr=CTR),
        "new_posts",
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    user_weeks = (
        filter_user_events(events)
        .select("user_id", *aliased_columns(week=week_start()))
        .distinct()
    )
    return (
        user_weeks.select(
            "week",
            *aliased_columns(cohort_week=f"min(week) {over_clause(['user_id'])}"),
        )
        .groupBy(
            "cohort_week",
            *aliased_columns(weeks_since="int(datediff(week, cohort_week) DIV 7)"),
        )
        .agg(*aliased_columns(active_users="count(*)"))
        .selectExpr(
            "cohort_week",
            "weeks_since",
            f"max(active_users) {over_clause(['cohort_week'])} AS cohort_users",
            "active_users",
        )
        .withColumns(exprs(retention_pct=percentage("active_users", "cohort_users")))
    )


def compute_dau_drop_by_segment(
    events: DataFrame,
    profiles: DataFrame,
    day: date,
    baseline_days: int = 7,
    attributes: Sequence[str] = ("platform", "city"),
) -> DataFrame:
    """Compare each segment's DAU on ``day`` with its average over the preceding ``baseline_days``."""
    is_target_day = f"day = {literal(day)}"
    user_days = (
        filter_user_events(events, Period.ending(day, baseline_days + 1))
        .select("user_id", "day")
        .distinct()
    )
    dau_aggs = aliased_columns(
        dau=f"count_if({is_target_day})",
        baseline_dau=f"count_if(NOT {is_target_day}) / {baseline_days}",
    )
    segments = (
        with_profile(user_days, profiles, attributes)
        .groupBy(*attributes)
        .agg(*dau_aggs)
    )
    dau_drop = "baseline_dau - dau"
    return segments.withColumns(
        exprs(lost_users=dau_drop, lost_pct=percentage(dau_drop, "baseline_dau"))
    )


def _build_user_panel(events: DataFrame, baseline: Period, weeks: int) -> DataFrame:
    """Return the users active in the ``baseline`` week (n = 0), with ``likes_<n>`` and ``views_<n>`` for each week n."""
    week_expr = f"datediff(day, {literal(baseline.first)}) DIV 7"
    weekly_counts = {
        f"{metric}_{week}": f"{count_expr} FILTER (WHERE {week_expr} = {week})"
        for metric, count_expr in LIKE_VIEW_COUNTS.items()
        for week in range(weeks + 1)
    }
    by_user = filter_user_events(
        events, Period.starting(baseline.first, 7 * (weeks + 1))
    ).groupBy("user_id")
    return by_user.agg(*aliased_columns(first_day="min(day)", **weekly_counts)).filter(
        baseline.covers("first_day")
    )


def compute_panel_response(events: DataFrame, start: date, weeks: int = 3) -> DataFrame:
    """Compare weekly likes and views from ``start`` onwards with the preceding week, for users active in that week."""
    baseline = Period.ending(start - timedelta(1), 7)
    labels, comparisons = [], []
    for metric, week in product(LIKE_VIEW_COUNTS, range(1, weeks + 1)):
        label = {
            "metric": literal(metric),
            "week_start": literal(baseline.first + timedelta(weeks=week)),
        }
        labels.append(label)
        comparisons.append(
            {**label, "base": f"{metric}_0", "change": f"{metric}_{week} - {metric}_0"}
        )

    # Aggregate users with the same change into one row. Producing n distinct changes takes n^2/4 events, so the exact
    # median only sorts a short list at any scale.
    changes = _build_user_panel(events, baseline, weeks).select(
        explode_rows(comparisons)
    )
    change_counts = changes.groupBy("metric", "week_start", "change").agg(
        *aliased_columns(users="count(*)"), *sum_columns("base")
    )
    summary_aggs = aliased_columns(
        users="coalesce(sum(users), 0)",
        mean_base=ratio("sum(base)", "sum(users)"),
        mean_week=ratio("sum(base + change * users)", "sum(users)"),
        users_up="sum(if(change > 0, users, 0))",
        users_down="sum(if(change < 0, users, 0))",
        median_change="percentile(change, 0.5, users)",
    )
    placeholder_rows = create_single_row_df(events.sparkSession).select(
        explode_rows(labels)
    )
    return (
        change_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("metric", "week_start")
        .agg(*summary_aggs)
    )
