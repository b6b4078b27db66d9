"""Jobs that write and maintain tables. Each can be safely interrupted and rerun with the same ``output`` folder."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from liftlab.concurrency import run_concurrently
from liftlab.functions.actions import IS_LIKE, IS_VIEW
from liftlab.functions.expressions import literal, aliased_columns
from liftlab.operators.metrics.daily import compute_daily_history, daily_metrics
from liftlab.operators.metrics.sketches import (
    build_daily_user_sketches,
    estimate_rolling_users,
)
from liftlab.operators.metrics.users import user_history
from liftlab.periods import Period
from liftlab.plans.defaults import (
    FIRST_STORED_AT,
    REPORT_PERIOD,
    SPLIT_WEEK,
    TESTED_GROUPS,
)
from liftlab.plans.output import resolve_output_folder
from liftlab.sources.catalog import CatalogTable
from liftlab.sources.event_log import filter_dated_events, filter_by_groups
from liftlab.sources.feed import (
    read_events,
    read_raw_events,
    read_table,
    compute_per_user,
)
from liftlab.sources.schemas import EVENT_COLUMNS, LOAD_TIME_COLUMNS, TABLE_COLUMNS
from liftlab.sources.tables import Table, publish
from liftlab.stores.daily import DailyMetrics
from liftlab.stores.lines import LoadedLines, MergedLog
from liftlab.stores.loads import count_rows_by_load
from liftlab.stores.mirror import Mirror
from liftlab.stores.series import SeriesValues
from liftlab.stores.user_days import UserDays


def _overwrite_days(
    days: DataFrame, period: Period | None, folder: str, name: str
) -> DataFrame:
    """Overwrite the table's rows in ``period`` (all rows if None) with one row per day, and return the table."""
    table = Table(days.sparkSession, folder, name, dict(days.dtypes))
    table.overwrite_where(period.covers() if period else "true", days)
    return table.read()


def event_log_extract(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite ``event_extract`` with the given groups' events in ``period``, partitioned by experiment group."""
    events = filter_by_groups(
        filter_dated_events(read_events(spark, data), period), groups
    )
    extract_df = events.select(
        *EVENT_COLUMNS, "day", *aliased_columns(is_like=IS_LIKE, is_view=IS_VIEW)
    )
    folder = resolve_output_folder(spark, output, "event_log_extract")
    table = Table(
        spark,
        folder,
        "event_extract",
        dict(extract_df.dtypes),
        ["exp_group"],
        in_order=True,
    )
    table.overwrite(extract_df)
    return table.read()


def catalog_event_log(
    spark: SparkSession,
    data: str,
    database: str = "feed",
    table: str = "events",
    buckets: int | None = None,
    ctr_period: Period = SPLIT_WEEK,
    period: Period = REPORT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Publish the event log as a catalog table bucketed by user, replacing any existing table.

    Then reads the table by name to write ``daily_metrics`` and ``user_history``, and returns ``user_history``.
    """
    raw_events = read_raw_events(spark, data)
    qualified_name = f"{database}.{table}"
    folder = resolve_output_folder(spark, output, "catalog_event_log")
    CatalogTable(spark, qualified_name).publish(
        raw_events, f"{folder}/published", buckets
    )
    tables = {
        "daily_metrics": daily_metrics(read_events(spark, qualified_name), period),
        "user_history": compute_per_user(
            spark, qualified_name, lambda events: user_history(events, ctr_period)
        ),
    }
    return publish(folder, tables)["user_history"]


def catalog_feed_tables(
    spark: SparkSession,
    data: str,
    database: str = "feed",
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish all feed tables to one catalog database, and return their row counts.

    The event log, profiles and assignments are bucketed identically by user, so they join without a shuffle. This job
    can also snapshot a remote database, so that downstream jobs do not each have to query it.
    """
    tables = {name: read_table(spark, data, name) for name in TABLE_COLUMNS}
    folder = f"{resolve_output_folder(spark, output, 'catalog_feed_tables')}/published"

    def publish_and_count(name: str) -> DataFrame:
        table = CatalogTable(spark, f"{database}.{name}")
        table.publish(tables[name], folder, buckets)
        return table.read().agg(
            *aliased_columns(table_name=literal(name), row_count="count(*)")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(publish_and_count, name) for name in tables)),
    )


def catalog_feed_upsert(
    spark: SparkSession,
    data: str,
    database: str | None = None,
    buckets: int | None = None,
    batches: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Append new loads to the catalog's event log, export lines and readings tables, preserving their bucketing.

    Missing tables are created, by default in a database whose name is derived from ``output``. Writes are append-only,
    so streaming queries can read the tables by name. Returns load and row counts per table and load date.
    """
    sources = {name: read_table(spark, data, name) for name in LOAD_TIME_COLUMNS}
    folder = f"{resolve_output_folder(spark, output, 'catalog_feed_upsert')}/published"
    database = database or f"feed_{zlib.crc32(folder.encode()):08x}"

    def sync_and_summarise(name: str) -> DataFrame:
        table = CatalogTable(spark, f"{database}.{name}")
        load_time_col = LOAD_TIME_COLUMNS[name]
        Mirror(table, load_time_col, folder, buckets).catch_up(sources[name], batches)
        loads_by_day = count_rows_by_load(table.read(), load_time_col).groupBy(
            *aliased_columns(table_name=literal(name), day="date(load)")
        )
        return loads_by_day.agg(
            *aliased_columns(
                loads="count(*)", row_count="sum(row_count)", last_load="max(load)"
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(sync_and_summarise, name) for name in sources)
        ),
    )


def load_action_lines(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load valid export lines into ``line_events``, and invalid ones with their raw text into ``quarantined_lines``."""
    folder = resolve_output_folder(spark, output, "load_action_lines")
    line_store = LoadedLines(spark, folder)
    line_store.load(read_table(spark, data, "action_lines"))
    return line_store.read()


def merge_action_lines(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge a second collector's events into ``merged_log``, a copy of the event log, skipping duplicates."""
    folder = resolve_output_folder(spark, output, "merge_action_lines")
    merged_log = MergedLog(spark, folder)
    merged_log.catch_up(read_table(spark, data, "feed_actions"))
    return merged_log.merge(read_table(spark, data, "action_lines"))


def daily_metrics_backfill(
    spark: SparkSession,
    data: str,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill ``daily_history`` from the full event log, or overwrite only the days in ``period``."""
    folder = resolve_output_folder(spark, output, "daily_metrics_backfill")
    return _overwrite_days(
        compute_daily_history(read_events(spark, data), period),
        period,
        folder,
        "daily_history",
    )


def daily_metrics_upsert(
    spark: SparkSession,
    data: str,
    period: Period = REPORT_PERIOD,
    first_stored_at: datetime = FIRST_STORED_AT,
    output: str | None = None,
) -> DataFrame:
    """Upsert new loads into ``daily_metrics``, restating the days affected by late-arriving rows.

    Loads before ``first_stored_at`` form the ``first_daily_metrics`` baseline; ``change`` compares each day against it.
    """
    events = read_table(spark, data, "feed_actions")
    folder = resolve_output_folder(
        spark, output, "daily_metrics_upsert", period, first_stored_at.isoformat()
    )
    table = DailyMetrics(spark, folder, period)
    table.catch_up(events, first_stored_at)
    return table.read()


def user_day_upsert(
    spark: SparkSession, data: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert new loads into ``user_days``, the table of daily counts per user."""
    folder = resolve_output_folder(spark, output, "user_day_upsert")
    table = UserDays(spark, folder)
    table.catch_up(read_table(spark, data, "feed_actions"), batches)
    return table.read()


def metric_series_upsert(
    spark: SparkSession, data: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert late-arriving and revised readings into ``series_values``, and quarantine invalid ones."""
    folder = resolve_output_folder(spark, output, "metric_series_upsert")
    table = SeriesValues(spark, folder)
    table.catch_up(read_table(spark, data, "metric_readings"), batches)
    return table.read()


def approx_active_users(
    spark: SparkSession,
    data: str,
    period: Period | None = None,
    windows: Sequence[int] = (1, 7, 28),
    output: str | None = None,
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from ``user_sketches``, one distinct-count sketch per day.

    If ``period`` is given, only its sketches are rebuilt and the stored sketches are reused for all other days.
    """
    sketches = build_daily_user_sketches(read_events(spark, data), period)
    folder = resolve_output_folder(spark, output, "approx_active_users")
    return estimate_rolling_users(
        _overwrite_days(sketches, period, folder, "user_sketches"), windows
    )
