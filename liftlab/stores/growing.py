"""Small-file compaction for long-lived state tables that receive a small append with every batch."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from liftlab.scratch import checkpoint
from liftlab.sources.tables import Table

MAX_SMALL_FILES = 8
_SMALL_FILE_BYTES = 4 * 1024 * 1024


class CompactingTable(Table):
    """A partitioned table that compacts a partition once it accumulates too many small files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        columns: Mapping[str, str],
        partition_col: str,
    ):
        super().__init__(spark, folder, name, columns, [partition_col], in_order=True)
        self._partition = partition_col

    def append(self, df: DataFrame) -> None:
        """Append ``df`` and compact its partitions if needed. Other partitions are not touched."""
        if not self.location.exists():
            super().append(self._in_few_files(df))
            return
        df = checkpoint(df)
        super().append(self._in_few_files(df))
        partitions_to_compact = [
            value
            for value in self.partitions_of(df)
            if self._small_files(value) > MAX_SMALL_FILES
        ]
        if partitions_to_compact:
            self.apply(
                f"compaction-{uuid.uuid4().hex}",
                self._in_few_files,
                partitions_to_compact,
            )

    def register(self, df: DataFrame) -> DataFrame:
        """Insert the missing rows of the deduplicated ``df`` and return all rows in its partitions."""
        self.append_missing(df, list(self.columns))
        return self.read(self.partitions_of(df))

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self._partition)

    def _small_files(self, partition_value: str) -> int:
        return sum(
            size < _SMALL_FILE_BYTES
            for size in (self.location / f"{self._partition}={partition_value}").sizes()
        )
