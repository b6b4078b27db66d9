"""Hourly activity with exact distinct user counts.

Whether a row is counted depends only on its event time and load time, never on processing time. Each hour's users are
stored in a day-partitioned table, so a batch only reads the days it has rows for, and a load that arrives weeks out of
order is counted like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.actions import LIKE_VIEW_COUNTS
from liftlab.functions.dates import to_epoch_hour, from_epoch_hour
from liftlab.functions.expressions import aliased_columns, sum_columns
from liftlab.operators.metrics.users import with_ctr
from liftlab.scratch import checkpoint
from liftlab.sources.schemas import TABLE_COLUMNS, validate_schema
from liftlab.sources.tables import Table
from liftlab.stores.growing import CompactingTable
from liftlab.streaming.runner import Pace, run_streams

_COLUMNS = {
    "hour_start": "timestamp_ntz",
    "users": "bigint",
    "likes": "bigint",
    "views": "bigint",
    "ctr": "double",
}
_USER_HOUR_COLUMNS = {"day": "date", "hour_start": "timestamp_ntz", "user_id": "bigint"}


def maintain_hourly_activity(
    events: DataFrame,
    folder: str,
    trigger_config: Pace = Pace(),
    max_delay_hours: int = 25,
) -> DataFrame:
    """Maintain ``hourly_activity`` and write the excluded rows to ``set_aside``.

    A row is counted if it has an event time and was loaded at most ``max_delay_hours`` after the start of its hour.
    """
    validate_schema(events, TABLE_COLUMNS["feed_actions"], "event log")
    # Subtract a microsecond so that a row loaded exactly at the cutoff is still on time.
    hours_late = f"{to_epoch_hour('loaded_at - INTERVAL 1 MICROSECOND')} - {to_epoch_hour('time')}"
    is_on_time = f"coalesce({hours_late} < {max_delay_hours}, false)"
    table = Table(events.sparkSession, folder, "hourly_activity", _COLUMNS)
    hourly_users = CompactingTable(
        events.sparkSession, folder, "hourly_users", _USER_HOUR_COLUMNS, "day"
    )

    def merge_activity(batch_df: DataFrame, existing: DataFrame) -> DataFrame:
        by_user_hour = batch_df.groupBy(
            *aliased_columns(
                day="date(time)", hour_start=from_epoch_hour(to_epoch_hour("time"))
            ),
            "user_id",
        )
        incoming = checkpoint(by_user_hour.agg(*aliased_columns(**LIKE_VIEW_COUNTS)))
        user_counts = (
            hourly_users.register(incoming)
            .groupBy("hour_start")
            .agg(*aliased_columns(users="count(user_id)"))
        )
        combined = existing.unionByName(incoming, allowMissingColumns=True).unionByName(
            user_counts, allowMissingColumns=True
        )
        return with_ctr(
            combined.groupBy("hour_start").agg(
                *aliased_columns(users="max(users)"), *sum_columns("likes", "views")
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(
            f"batch-{batch_id}", lambda existing: merge_activity(batch_df, existing)
        )

    writers = {
        "hourly_activity": events.filter(is_on_time)
        .select("user_id", "action", "time")
        .writeStream.foreachBatch(process_batch),
        "set_aside": events.filter(f"NOT {is_on_time}")
        .writeStream.format("parquet")
        .option("path", f"{folder}/set_aside"),
    }
    run_streams(folder, writers, trigger_config)
    return table.read()
