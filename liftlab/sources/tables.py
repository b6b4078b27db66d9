"""Output tables stored as plain Parquet directories, written so that an interrupted job can safely be rerun.

Any Parquet reader can read ``<base_dir>/<name>``. Recovery state is stored separately from the data, as empty marker
files under ``<base_dir>/_journal/<name>``. Each table supports one writer at a time, and directories that this package
did not create are never written to.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, xxhash64

from liftlab.concurrency import run_concurrently
from liftlab.functions.expressions import aliased_columns, struct
from liftlab.operators.skew import prefilter_by_keys
from liftlab.scratch import checkpoint
from liftlab.session import get_parallelism
from liftlab.sources.files import Location
from liftlab.sources.schemas import to_ddl

log = logging.getLogger(__name__)

# Values of Spark's partitionOverwriteMode option.
_WHOLE_TABLE = "static"
_NAMED_PARTITIONS = "dynamic"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A Parquet table with a fixed schema, optionally partitioned by date or integer columns.

    Rows are repartitioned by :meth:`gathered` before writing. Set ``in_order`` to skip that shuffle when each task
    already covers few table partitions, as is typical for a log. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
        in_order: bool = False,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.columns = dict(columns)
        self.location = Location(spark, base_dir) / name
        self._partition_by = list(partition_by)
        self._in_order = in_order
        self._options = dict(options or {})
        self._journal = Location(spark, base_dir) / "_journal" / name

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the table, which is empty before the first write. With ``partitions``, no other partition is listed."""
        if partitions is None:
            return self._read([self.location] if self.location.exists() else [])
        existing_names = set(self.location.names())
        requested_names = {f"{self._partition_by[0]}={value}" for value in partitions}
        paths = [
            self.location / name
            for name in sorted(requested_names)
            if name.partition("/")[0] in existing_names
        ]
        return self._read(
            [path for path in paths if path.name in existing_names or path.exists()],
            self.location,
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions in ``df``, as strings like ``2024-01-12`` or ``2024-01-12/bucket=3``."""
        segments = [
            f"'/{name}=', coalesce(string({name}), '{_NULL_PARTITION}')"
            for name in self._partition_by
        ]
        paths_df = (
            df.select(*self._partition_by)
            .distinct()
            .selectExpr(f"concat({', '.join(segments)})")
        )
        return sorted(path.partition("=")[2] for (path,) in paths_df.collect())

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by range, so that tasks write few files and stay balanced even with skewed table partitions."""
        if not self._partition_by:
            return df
        return df.repartitionByRange(
            get_parallelism(self.spark), *self._partition_by, xxhash64(*df.columns)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish_staged()
        self._replace(df, _WHOLE_TABLE, "overwrite")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._replace(df, _NAMED_PARTITIONS, "overwrite")

    def replace_partitions(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those for which ``df`` has no rows."""
        df = checkpoint(df)
        self.overwrite_partitions(df)
        empty_df = self._read([]).drop(*self._partition_by)
        for value in self.partitions_of(
            self.read(sorted(set(partitions) - set(self.partitions_of(df))))
        ):
            empty_df.write.mode("overwrite").parquet(
                str(self.location / f"{self._partition_by[0]}={value}")
            )

    def overwrite_where(self, condition: str, df: DataFrame) -> None:
        """Replace the rows matching ``condition`` with ``df``. This rewrites the whole table, so keep it small."""
        self.apply(
            uuid.uuid4().hex,
            lambda existing_df: existing_df.filter(
                f"({condition}) IS NOT TRUE"
            ).unionByName(df),
        )

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table, using a null-safe anti join."""
        if not self.location.exists():
            return df
        df = checkpoint(df)
        existing_df = prefilter_by_keys(
            self.read(self.partitions_of(df) if self._partition_by else None), df, keys
        )
        existing_keys = existing_df.select(
            *aliased_columns(stored_key=struct(*keys))
        ).distinct()
        return df.join(existing_keys, expr(f"{struct(*keys)} = stored_key"), "anti")

    def append(self, df: DataFrame) -> None:
        """Append ``df``. An interrupted append may be partially written, so pass only rows from :meth:`missing`."""
        # Use a new attempt ID: a killed append leaves completed task files behind, which Hadoop would commit with the
        # next job that has the same ID.
        attempt_id = (
            max(map(int, (self.location / "_temporary").names()), default=-1) + 1
        )
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(str(self.location))
        self._record("append")

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of ``df`` whose keys are not yet in the table. ``df`` must be unique on ``keys``."""
        self.append(self.missing(df, keys))

    def apply(
        self,
        batch_id: str,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[object] | None = None,
    ) -> None:
        """Replace the existing rows with the result of applying ``transform`` to them, exactly once per ``batch_id``.

        With ``partitions``, only those are read and replaced; the transform must leave rows in each. The output is
        fully staged before the table is modified, and the next call commits it if this one is interrupted.
        """
        if self.has_applied(batch_id):
            log.info("%s has %s already", self.location, batch_id)
            return
        if not (self._journal / "applied").has_content():
            self._replace(transform(self._read([])), _WHOLE_TABLE, batch_id)
            return
        overwrite_mode = _WHOLE_TABLE if partitions is None else _NAMED_PARTITIONS
        staging_dir = (self._journal / "staged").new_child(quote(batch_id, safe=""))
        self._typed(transform(self.read(partitions))).write.parquet(
            str(staging_dir / "rows")
        )
        (staging_dir / overwrite_mode).touch()
        self._replace(self._read([staging_dir / "rows"]), overwrite_mode, batch_id)
        staging_dir.remove()

    def has_applied(self, batch_id: str) -> bool:
        """Return whether :meth:`apply` has committed this batch."""
        self._publish_staged()
        return self._marker(batch_id).exists()

    def applied_batches(self) -> list[str]:
        """Return the batch IDs of all committed writes."""
        self._publish_staged()
        return [unquote(name) for name in (self._journal / "applied").names()]

    def _publish_staged(self) -> None:
        """Commit batches staged by an interrupted run. A batch is fully staged once it has an overwrite mode marker."""
        for name in (self._journal / "staged").names():
            staging_dir = self._journal / "staged" / name
            batch_id = unquote(name.rpartition("-")[0])
            for overwrite_mode in {_WHOLE_TABLE, _NAMED_PARTITIONS}.intersection(
                staging_dir.names()
            ):
                if not self._marker(batch_id).exists():
                    log.warning(
                        "completing %s of %s, which a stopped run had staged",
                        batch_id,
                        self.location,
                    )
                    self._replace(
                        self._read([staging_dir / "rows"]), overwrite_mode, batch_id
                    )

    def _replace(self, df: DataFrame, overwrite_mode: str, batch_id: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.mode("overwrite").parquet(str(self.location))
        self._record(batch_id)

    def _record(self, batch_id: str) -> None:
        self._marker(batch_id).touch()
        log.info("wrote %s (%s)", self.location, batch_id)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._claim()
        df = self._typed(df)
        writer = (df if self._in_order else self.gathered(df)).write
        return writer.options(**self._options).partitionBy(*self._partition_by)

    def _claim(self) -> None:
        """Mark the directory as owned by this table before the first write, to avoid overwriting unrelated data."""
        ownership_marker = self._journal / "created"
        if not ownership_marker.exists():
            if self.location.exists():
                raise FileExistsError(
                    f"{self.location} was not written by this job; choose another folder"
                )
            ownership_marker.touch()

    def _marker(self, batch_id: str) -> Location:
        return self._journal / "applied" / quote(batch_id, safe="")

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ]
        )

    def _read(
        self, locations: Sequence[Location], base_path: Location | None = None
    ) -> DataFrame:
        if not locations:
            return self._typed(
                self.spark.range(0).selectExpr(
                    *[f"NULL AS `{name}`" for name in self.columns]
                )
            ).limit(0)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", str(base_path or locations[0])
        )
        return self._typed(reader.parquet(*map(str, locations)))


def publish(
    base_dir: str,
    tables: Mapping[str, DataFrame],
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write each DataFrame to the table named by its key, overwriting earlier output, and return the written tables."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(df.sparkSession, base_dir, name, dict(df.dtypes), options=options)
        table.overwrite(df)
        return table.read()

    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(write_table, name, df) for name, df in tables.items())
            ),
        )
    )


class KeyedTable:
    """A merge-on-read table with one current row per key, for keys such as user IDs that partitioning cannot isolate.

    Rewriting the table for every batch would cost as much for ten changes as for a full refresh. Instead, each batch
    is written as its own partition, readers take the latest ``version`` of each key, and the partitions are compacted
    into one every ``fold_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        fold_every: int = 24,
    ):
        self._versions = Table(
            spark,
            base_dir,
            name,
            {**columns, "version": "bigint"},
            ["version"],
            in_order=True,
        )
        self._columns = list(columns)
        self._keys = list(keys)
        self._fold_every = fold_every

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._versions.read())

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Upsert ``updates_df`` by key. Versions increment from 0; the latest version may be retried."""

        def with_version(df: DataFrame, version_number: int) -> DataFrame:
            return df.selectExpr("*", f"{version_number} AS version")

        if version and version % self._fold_every == 0:
            self._versions.apply(
                f"fold-{version}",
                lambda existing_df: with_version(
                    self._latest(existing_df), version - 1
                ),
            )
        self._versions.overwrite_partitions(with_version(updates_df, version))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        agg_exprs = {
            name: f"max_by({name}, version)"
            for name in self._columns
            if name not in self._keys
        }
        return (
            versions_df.groupBy(*self._keys)
            .agg(*aliased_columns(**agg_exprs))
            .select(*self._columns)
        )
