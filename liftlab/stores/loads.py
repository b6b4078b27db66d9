"""Incremental loading: find the rows of a growing source that have not been applied to a target table yet.

A *load* is the set of source rows that share a load timestamp. Loads are applied oldest first, in batches named after
their last load, and a ledger table records each load's row count. A load that arrives late, or grows after it was
applied, no longer matches the ledger, and the target table is asked to recompute the data that load affects.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from liftlab.functions.expressions import literal, aliased_columns
from liftlab.operators.skew import join_lookup
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import event_log, filter_by_days
from liftlab.sources.tables import Table

BatchHandler = Callable[[str, DataFrame], object]

_BATCH_PREFIX = "loads-through-"


def get_high_water_mark(table: Table) -> datetime | None:
    """Return the timestamp of the latest load applied to the table, or ``None`` if there is none."""
    timestamps = [
        batch_id.removeprefix(_BATCH_PREFIX)
        for batch_id in table.applied_batches()
        if batch_id.startswith(_BATCH_PREFIX)
    ]
    return max(map(datetime.fromisoformat, timestamps), default=None)


def _filter_after_mark(
    rows: DataFrame, load_time_col: str, high_water_mark: datetime | None
) -> DataFrame:
    return (
        rows.filter(f"{load_time_col} > {literal(high_water_mark)}")
        if high_water_mark
        else rows
    )


def count_rows_by_load(rows: DataFrame, load_time_col: str) -> DataFrame:
    """Return the ``row_count`` of each ``load``, reading only ``load_time_col``."""
    load_key = aliased_columns(
        load=f"coalesce({load_time_col}, raise_error('a row without {load_time_col} belongs to no load'))"
    )
    return rows.groupBy(*load_key).agg(*aliased_columns(row_count="count(*)"))


def compute_load_digest(load_counts: DataFrame) -> str | None:
    """Return a short hash of the :func:`count_rows_by_load` output that changes whenever any count does."""
    return load_counts.selectExpr("hex(bit_xor(xxhash64(load, row_count)))").first()[0]


def compute_batch_boundaries(load_counts: DataFrame, batches: int) -> list[datetime]:
    """Split the loads into at most ``batches`` roughly equal batches and return each one's last load, in order."""
    percentile_exprs = [
        f"percentile_approx(load, {literal(i / batches)})" for i in range(1, batches)
    ]
    [boundaries] = load_counts.selectExpr(*percentile_exprs, "max(load)").collect()
    return sorted(set(boundaries) - {None})


class IncrementalLoader:
    """Tracks which loads of ``rows``, keyed by ``load_time_col``, have been applied to ``table`` under ``folder``."""

    def __init__(self, rows: DataFrame, load_time_col: str, table: Table, folder: str):
        self._rows = rows
        self._clock = load_time_col
        self._table = table
        self._ledger = Table(
            table.spark,
            folder,
            "applied_loads",
            {"load": "timestamp_ntz", "row_count": "bigint"},
        )
        self._sizes = checkpoint(count_rows_by_load(rows, load_time_col))
        self.version = self.version_before(None)

    def version_before(self, cutoff: datetime | None) -> str:
        """Return a version id for the loads before ``cutoff`` that changes whenever one of their row counts does."""
        return f"input-{compute_load_digest(self._before(cutoff))}"

    def whole_days(self, changed_events: DataFrame) -> DataFrame:
        """Return all events up to the high-water mark that fall on the same days as ``changed_events``.

        Raises ``ValueError`` if the source has lost rows, since recomputing their days would drop them from the target.
        """
        high_water_mark = literal(get_high_water_mark(self._table))
        recorded_counts = (
            self._ledger.read()
            .filter(f"load <= {high_water_mark}")
            .withColumnRenamed("row_count", "recorded")
        )
        if (
            not recorded_counts.join(self._sizes, "load", "left")
            .filter("coalesce(row_count, 0) < recorded")
            .isEmpty()
        ):
            raise ValueError(
                f"a load in {self._table.location} has changed, and the input has lost earlier rows"
            )
        return filter_by_days(
            self._rows.filter(f"{self._clock} <= {high_water_mark}"),
            event_log(changed_events),
        )

    def catch_up(
        self,
        on_new: BatchHandler,
        on_changed: BatchHandler,
        batches: int = 1,
        before: datetime | None = None,
    ) -> None:
        """Pass changed loads in full to ``on_changed``, then new loads to ``on_new`` in at most ``batches`` batches.

        Both handlers receive a batch id that the table applies only once, so a later run can use different batch
        boundaries without double counting.
        """
        if batches < 1:
            raise ValueError(f"cannot cut loads into {batches} batches")
        high_water_mark = get_high_water_mark(self._table)
        self._reconcile(high_water_mark, on_changed)
        for batch_end in compute_batch_boundaries(
            _filter_after_mark(self._before(before), "load", high_water_mark), batches
        ):
            rows = _filter_after_mark(self._rows, self._clock, high_water_mark).filter(
                f"{self._clock} <= {literal(batch_end)}"
            )
            on_new(f"{_BATCH_PREFIX}{batch_end.isoformat()}", rows)
            high_water_mark = batch_end

    def _reconcile(
        self, high_water_mark: datetime | None, on_changed: BatchHandler
    ) -> None:
        """Reprocess changed loads, then update the ledger before new loads are added, so any failure is recoverable."""
        if high_water_mark and not self._ledger.has_applied(self.version):
            changed_counts = self._sizes.filter(
                f"load <= {literal(high_water_mark)}"
            ).subtract(self._ledger.read())
            changed_loads = checkpoint(
                changed_counts.selectExpr(f"load AS {self._clock}")
            )
            if not changed_loads.isEmpty():
                on_changed(
                    self.version,
                    join_lookup(self._rows, changed_loads, [self._clock], "semi"),
                )
        max_row_count = aliased_columns(row_count="max(row_count)")
        self._ledger.apply(
            self.version,
            lambda existing: existing.union(self._sizes)
            .groupBy("load")
            .agg(*max_row_count),
        )

    def _before(self, cutoff: datetime | None) -> DataFrame:
        return (
            self._sizes.filter(f"load < {literal(cutoff)}") if cutoff else self._sizes
        )
