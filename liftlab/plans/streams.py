"""Streaming jobs over a table's files. Restarting a job with the same ``output`` resumes from its checkpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftlab.periods import Period
from liftlab.plans.defaults import CAMPAIGN_STUDY, TESTED_GROUPS
from liftlab.plans.output import resolve_output_folder
from liftlab.sources.feed import get_stream_source_id, stream_table
from liftlab.streaming import alerts, days, deliveries, entities, hours
from liftlab.streaming.runner import Pace


def _open_stream(
    spark: SparkSession,
    data: str,
    table: str,
    pace: Pace,
    output: str | None,
    job: str,
    *terms: object,
) -> tuple[DataFrame, str]:
    """Return the table as a stream and the job's output folder, which is bound to the source to avoid double counts."""
    source_id = get_stream_source_id(spark, data, table)
    return stream_table(
        spark, data, table, pace.files_per_batch
    ), resolve_output_folder(spark, output, job, *terms, *source_id)


def stream_daily_metrics(
    spark: SparkSession, data: str, pace: Pace = Pace(), output: str | None = None
) -> DataFrame:
    """Incrementally update the seven daily metrics, with no cutoff for late-arriving events."""
    events, folder = _open_stream(
        spark, data, "feed_actions", pace, output, "stream_daily_metrics"
    )
    return days.maintain_daily_metrics(events, folder, pace)


def stream_user_ctr(
    spark: SparkSession, data: str, pace: Pace = Pace(), output: str | None = None
) -> DataFrame:
    """Incrementally update each user's cumulative likes, views and click-through rate."""
    events, folder = _open_stream(
        spark, data, "feed_actions", pace, output, "stream_user_ctr"
    )
    return entities.maintain_user_ctr(events, folder, pace)


def stream_post_first_seen(
    spark: SparkSession, data: str, pace: Pace = Pace(), output: str | None = None
) -> DataFrame:
    """Track each post's first-seen timestamp, correcting it when an earlier event arrives late."""
    events, folder = _open_stream(
        spark, data, "feed_actions", pace, output, "stream_post_first_seen"
    )
    return entities.maintain_post_first_seen(events, folder, pace)


def stream_split_monitor(
    spark: SparkSession,
    data: str,
    groups: Sequence[int] = TESTED_GROUPS,
    pace: Pace = Pace(),
    output: str | None = None,
) -> DataFrame:
    """Monitor the daily sample ratio and click-through rate difference between two groups."""
    events, folder = _open_stream(
        spark, data, "feed_actions", pace, output, "stream_split_monitor", *groups
    )
    return days.maintain_split_checks(events, groups, folder, pace)


def stream_hourly_activity(
    spark: SparkSession,
    data: str,
    open_hours: int = 25,
    pace: Pace = Pace(),
    output: str | None = None,
) -> DataFrame:
    """Aggregate users, likes and views per hour, separating out late events that arrive after their window closes."""
    events, folder = _open_stream(
        spark, data, "feed_actions", pace, output, "stream_hourly_activity", open_hours
    )
    return hours.maintain_hourly_activity(events, folder, pace, open_hours)


def stream_load_action_lines(
    spark: SparkSession, data: str, pace: Pace = Pace(), output: str | None = None
) -> DataFrame:
    """Ingest export files into an event table as they arrive, skipping duplicate deliveries."""
    lines, folder = _open_stream(
        spark, data, "action_lines", pace, output, "stream_load_action_lines"
    )
    return deliveries.load_deliveries(lines, folder, pace)


def stream_series_alerts(
    spark: SparkSession,
    data: str,
    baseline: Period = CAMPAIGN_STUDY.pre,
    threshold: float = 3.0,
    buckets: int = 4,
    pace: Pace = Pace(),
    output: str | None = None,
) -> DataFrame:
    """Raise and retract alerts as readings arrive, based on their z-score against the series' baseline period.

    Set ``buckets`` so that one day's readings fill roughly one file per bucket.
    """
    job_params = baseline, float(threshold), buckets
    readings, folder = _open_stream(
        spark,
        data,
        "metric_readings",
        pace,
        output,
        "stream_series_alerts",
        *job_params,
    )
    return alerts.maintain_series_alerts(
        readings, baseline, folder, pace, threshold, buckets
    )
