"""Per-user daily aggregates, used to compute user and daily metrics for any dates without scanning the event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftlab.functions.actions import LIKE_VIEW_COUNTS
from liftlab.functions.expressions import aliased_columns, sum_columns
from liftlab.operators.metrics.daily import aggregate_daily_activity
from liftlab.operators.metrics.users import with_ctr
from liftlab.periods import Period
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import filter_by_groups, filter_user_events
from liftlab.sources.tables import Table
from liftlab.stores.loads import IncrementalLoader

_KEY_COLUMNS = {"day": "date", "exp_group": "int", "user_id": "bigint"}
_COUNT_AGGS = {"events": "count(*)", **LIKE_VIEW_COUNTS}


class UserDays:
    """Event, like and view counts and the latest load time per day, experiment group and user, partitioned by day."""

    def __init__(self, spark: SparkSession, folder: str):
        columns = {
            **_KEY_COLUMNS,
            **dict.fromkeys(_COUNT_AGGS, "bigint"),
            "last_loaded_at": "timestamp_ntz",
        }
        self._folder = folder
        self.table = Table(spark, folder, "user_days", columns, ["day"])

    def read(self, days: Sequence[object] | None = None) -> DataFrame:
        """Return the stored rows, optionally restricted to ``days``."""
        return self.table.read(days)

    def user_ctr(
        self, period: Period, groups: Sequence[int] | None = None
    ) -> DataFrame:
        """Return likes, views and click-through rate per user and group, reading only the partitions in ``period``."""
        by_user = filter_by_groups(self.read(period.dates()), groups).groupBy(
            "user_id", "exp_group"
        )
        return with_ctr(by_user.agg(*sum_columns("likes", "views")))

    def group_days(self, period: Period) -> DataFrame:
        """Return daily metrics per group. Unlike metrics computed from the log, these exclude events without a user."""
        return aggregate_daily_activity(self.read(period.dates()), ["exp_group"])

    def upsert(
        self, batch_id: str, events: DataFrame, whole_days: bool = False
    ) -> list[str]:
        """Merge a batch into its event-time day partitions, however late it arrives, and return those days.

        With ``whole_days``, the batch must contain all events for its days and overwrites those partitions.
        """
        aggs = aliased_columns(**_COUNT_AGGS, last_loaded_at="max(loaded_at)")
        incoming = checkpoint(
            filter_by_groups(filter_user_events(events))
            .groupBy(*_KEY_COLUMNS)
            .agg(*aggs)
        )
        days = self.table.partitions_of(incoming)

        def merge_counts(existing: DataFrame) -> DataFrame:
            grouped = (
                incoming if whole_days else incoming.unionByName(existing)
            ).groupBy(*_KEY_COLUMNS)
            return grouped.agg(
                *sum_columns(*_COUNT_AGGS),
                *aliased_columns(last_loaded_at="max(last_loaded_at)"),
            )

        self.table.apply(batch_id, merge_counts, days)
        return days

    def catch_up(self, events: DataFrame, batches: int = 1) -> None:
        """Load all events that have not been applied to the table yet."""
        loader = IncrementalLoader(events, "loaded_at", self.table, self._folder)

        def restate_days(batch_id: str, changed_events: DataFrame) -> None:
            self.upsert(batch_id, loader.whole_days(changed_events), whole_days=True)

        loader.catch_up(self.upsert, restate_days, batches)
