"""Incrementally sync a catalog table with a growing source table by appending only the missing rows.

There is no separate ledger: a load is incomplete if the target has fewer of its rows than the source. An interrupted
run, even one that wrote only some of its files, is therefore repaired by the next run without adding any row twice. A
successful run records its last load and a digest of the loads up to that point. As long as the source matches the
digest, only newer target rows are counted, and Parquet statistics let the scan skip all older files.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, literal, aliased_columns
from liftlab.operators.skew import join_lookup
from liftlab.scratch import checkpoint
from liftlab.sources.catalog import CatalogTable
from liftlab.stores.loads import (
    compute_batch_boundaries,
    compute_load_digest,
    count_rows_by_load,
)

log = logging.getLogger(__name__)

_COMPLETE_LOADS_PROPERTY = "liftlab.complete_loads"


class Mirror:
    """Mirrors a source into a catalog ``table``, one load per value of ``load_time_col``.

    A missing table is created in ``folder`` with the given number of ``buckets``. Concurrent writers are not supported.
    """

    def __init__(
        self,
        table: CatalogTable,
        load_time_col: str,
        folder: str,
        buckets: int | None = None,
    ):
        self._table = table
        self._clock = load_time_col
        self._folder = folder
        self._buckets = buckets

    def catch_up(self, source: DataFrame, batches: int = 1) -> int:
        """Append the rows of ``source`` that are missing from the table and return how many were added.

        New loads are appended oldest first, in at most ``batches`` batches. Loads may arrive late or grow, and duplicate
        source rows are preserved. A load that was removed from the source stays in the table. A load that has lost only
        some of its rows raises ``ValueError`` before anything is written.
        """
        if batches < 1:
            raise ValueError(f"cannot cut loads into {batches} batches")
        if self._table.exists():
            source = self._table.fitted(source)
        load_counts = checkpoint(count_rows_by_load(source, self._clock))
        mismatched_loads = checkpoint(
            self._with_rows_held(load_counts).filter("row_count != held")
        )
        if not (partial_loads := mismatched_loads.filter("held > 0")).isEmpty():
            self._table.append(self._rest_of(partial_loads, source))
        for batch_loads in _split_into_batches(
            mismatched_loads.filter("held = 0"), batches
        ):
            self._add(self._rows_of(batch_loads, source))
        if not self._table.exists():
            self._add(source.filter("false"))

        [(last_load,)] = load_counts.selectExpr("max(load)").collect()
        if last_load:
            self._table.note(
                _COMPLETE_LOADS_PROPERTY,
                [last_load.isoformat(), compute_load_digest(load_counts)],
            )
        [(rows_added,)] = mismatched_loads.selectExpr(
            "coalesce(sum(row_count - held), 0)"
        ).collect()
        log.info("added %d rows to %s", rows_added, self._table.name)
        return rows_added

    def _with_rows_held(self, load_counts: DataFrame) -> DataFrame:
        """Return the loads not known to be complete, with their row count in the target table as ``held``."""
        if not self._table.exists():
            return load_counts.withColumns(exprs(held="0L"))
        target, (last_load, digest) = self._table.read(), self._table.noted(
            _COMPLETE_LOADS_PROPERTY, [None, None]
        )
        if last_load:
            last_load = literal(datetime.fromisoformat(last_load))
            if (
                compute_load_digest(load_counts.filter(f"load <= {last_load}"))
                == digest
            ):
                load_counts = load_counts.filter(f"load > {last_load}")
                target = target.filter(f"{self._clock} > {last_load}")
        target_counts = count_rows_by_load(target, self._clock).withColumnRenamed(
            "row_count", "held"
        )
        return load_counts.join(target_counts, "load", "left").fillna({"held": 0})

    def _rows_of(self, loads: DataFrame, df: DataFrame) -> DataFrame:
        """Filter ``df`` to ``loads``. The range predicate is pushed down to the file scan or remote database."""
        [(first_load, last_load)] = loads.selectExpr("min(load)", "max(load)").collect()
        in_range = df.filter(
            f"{self._clock} >= {literal(first_load)} AND {self._clock} <= {literal(last_load)}"
        )
        load_keys = loads.select(*aliased_columns(**{self._clock: "load"}))
        return join_lookup(in_range, load_keys, [self._clock], "semi").to(df.schema)

    def _rest_of(self, loads: DataFrame, source: DataFrame) -> DataFrame:
        """Return the source rows that are missing from partially written ``loads``."""
        source_rows = self._rows_of(loads, source)
        target_rows = self._rows_of(loads, self._table.read())
        if not target_rows.exceptAll(source_rows).isEmpty():
            raise ValueError(
                f"a load in {self._table.name} has rows that the source has lost; publish the table anew"
            )
        return checkpoint(source_rows.exceptAll(target_rows))

    def _add(self, df: DataFrame) -> None:
        if self._table.exists():
            self._table.append(df)
        else:
            self._table.publish(df, self._folder, self._buckets)


def _split_into_batches(loads: DataFrame, batches: int) -> list[DataFrame]:
    upper_bounds = [
        f"load <= {literal(batch_end)}"
        for batch_end in compute_batch_boundaries(loads, batches)
    ]
    return [
        loads.filter(f"{current} AND NOT {previous}")
        for current, previous in zip(upper_bounds, ["false", *upper_bounds])
    ]
