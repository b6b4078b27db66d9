"""Daily metrics maintained from the event stream. Late events are never dropped; they update the day they belong to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import is_in
from liftlab.operators.experiments.balance import compare_sizes_and_means
from liftlab.operators.metrics.users import with_ctr
from liftlab.sources.event_log import filter_dated_events, filter_by_groups
from liftlab.sources.schemas import EVENT_COLUMNS
from liftlab.sources.tables import Table
from liftlab.stores.daily import DailyTotals
from liftlab.stores.user_days import UserDays
from liftlab.streaming.runner import Pace, run_streams


def maintain_daily_metrics(
    events: DataFrame, folder: str, trigger_config: Pace = Pace()
) -> DataFrame:
    """Maintain ``day_totals``: the seven daily metrics for every day with events."""
    totals = DailyTotals(events.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(f"batch-{batch_id}", batch_df)

    dated_events = filter_dated_events(events).select(*EVENT_COLUMNS)
    run_streams(
        folder,
        {"day_totals": dated_events.writeStream.foreachBatch(process_batch)},
        trigger_config,
    )
    return totals.read()


def maintain_split_checks(
    events: DataFrame, groups: Sequence[int], folder: str, trigger_config: Pace = Pace()
) -> DataFrame:
    """Maintain ``split_checks``: a daily size balance check of two groups and Welch's t-test on that day's user CTR."""
    user_days = UserDays(events.sparkSession, folder)

    def compute_checks(days: Sequence[str]) -> DataFrame:
        return compare_sizes_and_means(
            with_ctr(user_days.read(days)), "ctr", groups, by=["day"]
        )

    table = Table(
        events.sparkSession, folder, "split_checks", dict(compute_checks([]).dtypes)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        days = user_days.upsert(batch_name, batch_df)
        table.apply(
            batch_name,
            lambda existing: existing.filter(
                f"NOT {is_in('string(day)', days)}"
            ).unionByName(compute_checks(days)),
        )

    run_streams(
        folder,
        {
            "split_checks": filter_by_groups(events, groups).writeStream.foreachBatch(
                process_batch
            )
        },
        trigger_config,
    )
    return table.read()
