"""Jobs that compute daily product metrics, audience metrics and post metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators.metrics import (
    attribution,
    audience,
    audit,
    daily,
    posts,
    series,
    sessions,
    shrinkage,
    users,
)
from liftlab.periods import Period
from liftlab.plans.defaults import (
    CAMPAIGN_WINDOW,
    CAMPAIGN_START,
    CAMPAIGN_WEEK,
    DROP_DAY,
    REPORT_PERIOD,
    PRE_CAMPAIGN_WEEK,
)
from liftlab.plans.output import resolve_output_folder
from liftlab.sources.feed import (
    EVENT_LOG_TABLE,
    read_events,
    read_raw_events,
    read_table,
    compute_per_user,
)
from liftlab.sources.readings import get_daily_values
from liftlab.sources.schemas import TABLE_COLUMNS
from liftlab.sources.sql import register_temp_views, run_sql, find_referenced_tables
from liftlab.sources.tables import publish

ACTIONS_BY_GROUP = """
SELECT exp_group, action, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts
FROM {db}.feed_actions
WHERE to_date(time) BETWEEN :first_day AND :last_day
GROUP BY exp_group, action
"""


def daily_metrics(
    spark: SparkSession,
    data: str,
    period: Period = REPORT_PERIOD,
    keep_empty_days: bool = False,
) -> DataFrame:
    """Compute daily active users, likes, views, their three ratios and new posts."""
    return daily.daily_metrics(read_events(spark, data), period, keep_empty_days)


def first_days(
    spark: SparkSession, data: str, period: Period = REPORT_PERIOD, count: int = 10
) -> DataFrame:
    """Preview the earliest days of the daily metrics table."""
    return daily.get_earliest_days(daily_metrics(spark, data, period), count)


def daily_metrics_by_group(
    spark: SparkSession, data: str, period: Period | None = None
) -> DataFrame:
    """Compute daily metrics per experiment group, including pooled and per-user click-through rates."""
    return daily.compute_daily_metrics_by_group(read_events(spark, data), period)


def daily_metrics_by_segment(
    spark: SparkSession,
    data: str,
    period: Period = REPORT_PERIOD,
    attributes: Sequence[str] = users.PROFILE_ATTRIBUTES,
) -> DataFrame:
    """Break the daily metrics down by platform, city and acquisition channel."""
    profiles = read_table(spark, data, "feed_users")
    return daily.compute_daily_metrics_by_segment(
        read_events(spark, data), profiles, period, attributes
    )


def period_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute audience, engagement and new post metrics for each named period. Periods may overlap."""
    return audience.compute_period_metrics(
        read_events(spark, data), read_table(spark, data, "study_periods")
    )


def pre_post_series(
    spark: SparkSession,
    data: str,
    pre: Period = PRE_CAMPAIGN_WEEK,
    post: Period = CAMPAIGN_WEEK,
) -> DataFrame:
    """Unpivot the seven daily metrics to long format and label the pre- and post-periods for charting."""
    unpivoted_df = series.unpivot_metrics(
        daily_metrics(spark, data, pre.spanning(post)), daily.DAILY_METRICS
    )
    return series.label_periods(unpivoted_df, {"pre": pre, "post": post})


def pre_post_change(
    spark: SparkSession,
    data: str,
    pre: Period = PRE_CAMPAIGN_WEEK,
    post: Period = CAMPAIGN_WEEK,
) -> DataFrame:
    """Rank the seven daily metrics by the size of their change from the pre-period to the post-period."""
    return series.rank_changes(
        daily_metrics(spark, data, pre.spanning(post)), daily.DAILY_METRICS, pre, post
    )


def metric_correlations(
    spark: SparkSession, data: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute the correlation matrix of the seven daily metrics, to identify redundant ones."""
    return series.compute_correlation_matrix(
        daily_metrics(spark, data, period), daily.DAILY_METRICS
    )


def app_metric_correlations(
    spark: SparkSession, data: str, period: Period | None = None
) -> DataFrame:
    """Compute pairwise correlations between the self-reported metrics of each affiliate app."""
    return series.compute_series_correlations(
        get_daily_values(read_table(spark, data, "metric_readings"), period), ["app_id"]
    )


def post_first_seen(spark: SparkSession, data: str) -> DataFrame:
    """Find when each post first appears in the event log."""
    return posts.get_post_first_seen(read_events(spark, data))


def campaign_top_posts(
    spark: SparkSession, data: str, period: Period = CAMPAIGN_WINDOW, count: int = 10
) -> DataFrame:
    """List each day's most viewed posts, to check whether a few posts drove an increase."""
    return posts.get_top_posts(read_events(spark, data), period, count)


def new_and_returning_users(
    spark: SparkSession, data: str, lapse_days: int = 7
) -> DataFrame:
    """Split each day's active users into new, retained and reactivated users."""
    return audience.count_new_and_returning_users(read_events(spark, data), lapse_days)


def cohort_retention(spark: SparkSession, data: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users, to check whether campaign-acquired users were retained."""
    return audience.compute_cohort_retention(read_events(spark, data))


def dau_drop_breakdown(
    spark: SparkSession, data: str, day: date = DROP_DAY, baseline_days: int = 7
) -> DataFrame:
    """Break a day's drop in active users down by platform and city."""
    return audience.compute_dau_drop_by_segment(
        read_events(spark, data),
        read_table(spark, data, "feed_users"),
        day,
        baseline_days,
    )


def user_campaign_response(
    spark: SparkSession, data: str, start: date = CAMPAIGN_START, weeks: int = 3
) -> DataFrame:
    """Track a fixed panel of users through a campaign, so that audience growth is not mistaken for an effect."""
    return audience.compute_panel_response(read_events(spark, data), start, weeks)


def session_metrics(
    spark: SparkSession,
    data: str,
    gap_seconds: int = sessions.DEFAULT_GAP_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each user's events, to show whether a campaign increased session count or session depth.

    Writes ``sessions`` and ``daily_sessions``, and returns ``daily_sessions``.
    """
    sessions_df = compute_per_user(
        spark, data, lambda events: sessions.sessionize(events, gap_seconds)
    )
    folder = resolve_output_folder(spark, output, "session_metrics")
    sessions_df = publish(folder, {"sessions": sessions_df})["sessions"]
    return publish(
        folder, {"daily_sessions": sessions.compute_daily_session_stats(sessions_df)}
    )["daily_sessions"]


def like_attribution(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Attribute each like to its preceding view, to measure view-to-like conversion and unattributed likes.

    Writes ``attributed_likes`` and ``daily_conversion``, and returns ``daily_conversion``.
    """
    events = read_events(spark, data)
    folder = resolve_output_folder(spark, output, "like_attribution")
    likes = publish(folder, {"attributed_likes": attribution.attributed_likes(events)})[
        "attributed_likes"
    ]
    return publish(
        folder,
        {"daily_conversion": attribution.compute_daily_conversion(events, likes)},
    )["daily_conversion"]


def smoothed_user_ctr(spark: SparkSession, data: str) -> DataFrame:
    """Shrink the noisy click-through rates of users with few views towards a prior fitted on all users."""
    return shrinkage.compute_smoothed_user_ctr(read_events(spark, data))


def event_log_audit(spark: SparkSession, data: str) -> DataFrame:
    """Count null values, unknown actions, late-arriving rows and duplicates per load date."""
    return audit.audit_loads(read_table(spark, data, "feed_actions"))


def sql_report(
    spark: SparkSession,
    data: str,
    text: str = ACTIONS_BY_GROUP,
    database: str | None = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Run an ad hoc SELECT query against the event log; by default, count actions per experiment group.

    The ``{db}`` placeholder in ``text`` resolves to ``database`` in the session catalog or, if that is not given, to
    the feed tables in ``data``. ``:first_day`` and ``:last_day`` are bound to the start and end of ``period``.
    """
    if not database:
        other_table_names = find_referenced_tables(text, "db").intersection(
            TABLE_COLUMNS
        ) - {EVENT_LOG_TABLE}
        tables = {name: read_table(spark, data, name) for name in other_table_names}
        database = register_temp_views(
            spark, {EVENT_LOG_TABLE: read_raw_events(spark, data), **tables}
        )
    return run_sql(
        spark,
        text,
        {"db": database},
        {"first_day": period.first, "last_day": period.last},
    )
