"""The daily metrics, maintained from new loads alone.

Likes and views simply add up. Active users and new posts do not, so side tables remember which users each day has seen
and when each post first appeared. A batch reads and writes only the days of its events and the buckets of its posts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftlab.concurrency import run_concurrently
from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    explode_rows,
    struct,
    sum_columns,
)
from liftlab.operators.metrics.daily import (
    DAILY_COLUMNS,
    DAILY_METRICS,
    daily_metrics,
    build_daily_table,
    user_days,
)
from liftlab.operators.metrics.posts import get_post_first_seen
from liftlab.operators.skew import prefilter_by_keys
from liftlab.periods import Period, filter_to_period
from liftlab.scratch import checkpoint
from liftlab.sources.tables import Table
from liftlab.stores.growing import CompactingTable
from liftlab.stores.loads import IncrementalLoader

# Posts with close ids share a bucket, so the new posts of a batch fall into few of them.
_POST_BUCKET = "int(pmod(shiftright(post_id, 16), 256))"


class NewPostCounts:
    """How many posts first appeared on each day.

    ``post_moves`` holds the days' counts so far, and the last batch's changes to them: +1 for a post on its new first
    day, and -1 on the day that it left. The next batch files those posts in ``post_arrivals``, where a post's earliest
    day counts, so filing one twice after a stop does no harm.
    """

    def __init__(self, spark: SparkSession, folder: str):
        post_day = {"post_id": "bigint", "day": "date"}
        self._moves = Table(
            spark, folder, "post_moves", {**post_day, "new_posts": "bigint"}
        )
        self._filed = CompactingTable(
            spark, folder, "post_arrivals", {**post_day, "bucket": "int"}, "bucket"
        )

    def add(self, batch: str, events: DataFrame) -> DataFrame:
        """Register a batch's posts. The result adds up to every day's ``new_posts``."""
        self._moves.apply(batch, lambda stored: self._with_moves_of(events, stored))
        return self._moves.read().drop("post_id")

    def _with_moves_of(self, events: DataFrame, stored: DataFrame) -> DataFrame:
        if self._moves.applied_batches():
            self._filed.append(
                stored.filter("post_id IS NOT NULL").withColumns(
                    exprs(bucket=_POST_BUCKET)
                )
            )
        seen = checkpoint(
            get_post_first_seen(events).select(
                "post_id", *aliased_columns(day="first_day", bucket=_POST_BUCKET)
            )
        )
        filed = prefilter_by_keys(
            self._filed.read(self._filed.partitions_of(seen)), seen, ["post_id"]
        )
        known = filed.groupBy("post_id").agg(*aliased_columns(moved_from="min(day)"))
        arrives = {"post_id": "post_id", "day": "day", "new_posts": "1"}
        leaves = {"post_id": "NULL", "day": "moved_from", "new_posts": "-1"}
        moved = seen.join(known, "post_id", "left").filter(
            "coalesce(day < moved_from, true)"
        )
        moves = moved.select(explode_rows([arrives, leaves])).filter("day IS NOT NULL")
        return moves.unionByName(
            stored.groupBy("day").agg(*sum_columns("new_posts")),
            allowMissingColumns=True,
        )


class DailyTotals:
    """The seven metrics of every day that has events, within ``period`` if one is given."""

    def __init__(self, spark: SparkSession, folder: str, period: Period | None = None):
        self._period = period
        self.table = Table(spark, folder, "day_totals", DAILY_COLUMNS)
        self._users = CompactingTable(
            spark, folder, "active_users", {"day": "date", "user_id": "bigint"}, "day"
        )
        self._posts = NewPostCounts(spark, folder)

    def read(self) -> DataFrame:
        """The stored rows."""
        return self.table.read()

    def add(self, batch: str, events: DataFrame) -> None:
        """Take in a batch of new events, unless one of that name is in already."""
        self._take_in(batch, events, "sum")

    def restate(self, batch: str, events: DataFrame) -> None:
        """Take in all the events of some days, among them those that are counted already."""
        self._take_in(batch, events, "max")

    def _take_in(self, batch: str, events: DataFrame, combine: str) -> None:
        if self.table.has_applied(batch):
            return
        steps = lambda: self._activity(events), lambda: filter_to_period(
            self._posts.add(batch, events), self._period
        )
        activity, new_posts = run_concurrently(self.table.spark, *steps)
        counts = aliased_columns(
            dau="max(dau)", likes=f"{combine}(likes)", views=f"{combine}(views)"
        )

        def restated(stored: DataFrame) -> DataFrame:
            rows = activity.union(stored.select(*activity.columns)).unionByName(
                new_posts, allowMissingColumns=True
            )
            return build_daily_table(
                rows.groupBy("day").agg(*counts, *sum_columns("new_posts"))
            )

        self.table.apply(batch, restated)

    def _activity(self, events: DataFrame) -> DataFrame:
        """Register the batch's users. The result has its likes and views, and the new ``dau``, for each of its days."""
        arrived = checkpoint(user_days(events, self._period))
        rows = self._users.register(arrived).unionByName(
            arrived.drop("user_id"), allowMissingColumns=True
        )
        return rows.groupBy("day").agg(
            *aliased_columns(dau="count(user_id)"), *sum_columns("likes", "views")
        )


class DailyMetrics:
    """The published daily table: the days that have a new post, each with its ``change`` against an earlier table."""

    def __init__(self, spark: SparkSession, folder: str, period: Period | None = None):
        self._folder, self._period = folder, period
        self._totals = DailyTotals(spark, folder, period)
        self._first = Table(spark, folder, "first_daily_metrics", DAILY_COLUMNS)
        self._table = Table(
            spark, folder, "daily_metrics", {**DAILY_COLUMNS, "change": "string"}
        )

    def read(self) -> DataFrame:
        """The stored rows."""
        return self._table.read()

    def upsert(self, batch: str, events: DataFrame) -> None:
        """Take in a batch of events: insert new days, restate changed ones, and remove those left without a post."""
        self._totals.add(batch, events)
        self._table.apply(batch, self._compared_with)

    def catch_up(self, events: DataFrame, first_stored_at: datetime) -> None:
        """Take in all that the table lacks. ``change`` compares with the table of the loads before the given time."""
        loads = IncrementalLoader(events, "loaded_at", self._totals.table, self._folder)

        def restate(batch: str, changed: DataFrame) -> None:
            self._totals.restate(batch, loads.whole_days(changed))

        def first_table(_: DataFrame) -> DataFrame:
            if not self._first.applied_batches():
                return self._current()
            # An early load has changed, and the totals may hold later ones by now.
            return daily_metrics(
                events.filter(f"loaded_at < {literal(first_stored_at)}"), self._period
            )

        loads.catch_up(self._totals.add, restate, before=first_stored_at)
        self._first.apply(loads.version_before(first_stored_at), first_table)
        loads.catch_up(self._totals.add, restate)
        self._table.apply(
            loads.version, lambda _: self._compared_with(self._first.read())
        )

    def _current(self) -> DataFrame:
        return self._totals.read().filter("new_posts > 0")

    def _compared_with(self, earlier: DataFrame) -> DataFrame:
        figures = struct(*DAILY_METRICS)
        change = f"CASE WHEN old IS NULL THEN 'inserted' WHEN old = {figures} THEN 'unchanged' ELSE 'updated' END"
        both = self._current().join(
            earlier.select("day", *aliased_columns(old=figures)), "day", "left"
        )
        return both.withColumns(exprs(change=change))
