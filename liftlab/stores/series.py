"""The current value per series and day, kept up to date as late, duplicate and revised readings arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftlab.concurrency import run_concurrently
from liftlab.functions.expressions import exprs, aliased_columns
from liftlab.scratch import checkpoint
from liftlab.sources.readings import IS_USABLE, get_daily_values
from liftlab.sources.schemas import TABLE_COLUMNS
from liftlab.sources.tables import Table
from liftlab.stores.growing import CompactingTable
from liftlab.stores.loads import IncrementalLoader

_READING_COLUMNS = TABLE_COLUMNS["metric_readings"]


def _count_unusable_readings(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(f"NOT {IS_USABLE}")
        .groupBy(*_READING_COLUMNS)
        .agg(*aliased_columns(copies="count(*)"))
    )


class SeriesValues:
    """Readings deduplicated by series and day and partitioned by day, with a quarantine table for unusable readings.

    Stored values are readings too, so merging a batch just deduplicates again. This makes merges order-independent and
    idempotent, even under a different batch id. With ``buckets``, each day is sub-partitioned by series.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._folder = folder
        self._bucket = (
            {"bucket": f"int(pmod(xxhash64(bigint(app_id)), {buckets}))"}
            if buckets
            else {}
        )
        columns = {**_READING_COLUMNS, **dict.fromkeys(self._bucket, "int")}
        self.table = Table(
            spark, folder, "series_values", columns, ["day", *self._bucket]
        )
        self.quarantine = CompactingTable(
            spark,
            folder,
            "unusable_readings",
            {**_READING_COLUMNS, "copies": "bigint"},
            "day",
        )

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Return the stored values, optionally restricted to ``partitions``."""
        return self.table.read(partitions)

    def days(self) -> list[str]:
        """List the days that have stored values."""
        return [
            name.removeprefix("day=")
            for name in self.table.location.names()
            if name.startswith("day=")
        ]

    def upsert(self, batch_id: str, readings: DataFrame) -> list[str]:
        """Merge a batch of readings and return the partitions that received usable readings."""
        incoming, _ = run_concurrently(
            self.table.spark,
            lambda: checkpoint(
                get_daily_values(readings).withColumns(exprs(**self._bucket))
            ),
            lambda: self.quarantine.append_missing(
                _count_unusable_readings(readings), list(_READING_COLUMNS)
            ),
        )

        def merge_values(existing: DataFrame) -> DataFrame:
            return get_daily_values(incoming.unionByName(existing)).withColumns(
                exprs(**self._bucket)
            )

        partitions = self.table.partitions_of(incoming)
        self.table.apply(batch_id, merge_values, partitions)
        return partitions

    def catch_up(self, readings: DataFrame, batches: int = 1) -> None:
        """Load all readings that have not been applied to the table yet."""
        IncrementalLoader(readings, "reported_at", self.table, self._folder).catch_up(
            self.upsert, self._restate, batches
        )

    def _restate(self, batch_id: str, readings: DataFrame) -> None:
        """Reprocess complete loads and recount their unusable readings."""
        self.upsert(batch_id, readings)
        unusable_counts = checkpoint(_count_unusable_readings(readings))

        def merge_counts(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(unusable_counts)
                .groupBy(*_READING_COLUMNS)
                .agg(*aliased_columns(copies="max(copies)"))
            )

        self.quarantine.apply(
            batch_id, merge_counts, self.quarantine.partitions_of(unusable_counts)
        )
