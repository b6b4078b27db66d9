"""Spark catalog tables, bucketed by user so that each user's rows are co-located.

Bucketing lets Spark group a table by user, and join two such tables, without a shuffle. However, each bucket is read by
a single task, and a shared account may own a third of the log. Each table therefore records its *skewed* users, whose
rows are read as plain Parquet files, using as many tasks as needed.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from liftlab.functions.expressions import quote_identifier, is_in, literal, sum_columns
from liftlab.scratch import checkpoint
from liftlab.session import get_shuffle_partitions
from liftlab.settings import ROWS_PER_TASK
from liftlab.sources.files import Location
from liftlab.sources.schemas import SchemaError

log = logging.getLogger(__name__)

# Table property listing the skewed users. Its presence also marks the table as safe for this package to replace.
_SKEWED_USERS_PROPERTY = "liftlab.crowded_users"


class _RowCounts(NamedTuple):
    """The total row count, plus per-user counts for users with more than a tenth of a write task's rows."""

    total: int
    large: dict[int | None, int]


def _get_sort_columns(df: DataFrame) -> list[str]:
    return [name for name in ("user_id", "time") if name in df.columns]


def _count_rows_by_user(df: DataFrame) -> DataFrame:
    return checkpoint(df.groupBy("user_id").count())


def _sum_counts(user_counts: DataFrame) -> int:
    [(total,)] = user_counts.selectExpr("coalesce(sum(count), 0)").collect()
    return total


def _get_write_task_count(spark: SparkSession, buckets: int) -> int:
    return buckets * math.ceil(get_shuffle_partitions(spark) / buckets)


def _sizes(user_counts: DataFrame, buckets: int) -> _RowCounts:
    """Summarize the output of :func:`_count_rows_by_user` into the row counts needed to plan a write."""
    spark = user_counts.sparkSession
    total = _sum_counts(user_counts)
    avg_task_rows = total // _get_write_task_count(spark, buckets)
    return _RowCounts(
        total,
        _collect_users_above(
            user_counts, max(ROWS_PER_TASK.of(spark), avg_task_rows // 10)
        ),
    )


def _repartition_by_bucket(
    df: DataFrame, buckets: int, row_counts: _RowCounts
) -> DataFrame:
    """Repartition so that each task holds rows from a single bucket and therefore writes one file.

    Users with more than a tenth of an average task's rows are salted across dedicated tasks to balance the load.
    """
    num_tasks = _get_write_task_count(df.sparkSession, buckets)
    avg_task_rows = row_counts.total // num_tasks
    min_task_rows = ROWS_PER_TASK.of(df.sparkSession)
    large_users = row_counts.large

    # Use the same hash as Spark's bucketing. The salt includes the input partition ID to spread duplicate rows too.
    cases = [
        f"WHEN ({_build_user_predicate(list(large_users))}) IS NOT TRUE THEN pmod(hash(user_id), {num_tasks})"
    ]
    salt = f"bigint(hash({', '.join(_get_sort_columns(df))})) + spark_partition_id()"
    for user_id, count in large_users.items():
        num_user_tasks = math.ceil(count / max(min_task_rows, avg_task_rows))
        cases.append(
            f"WHEN user_id <=> {literal(user_id)} THEN {num_tasks} + int(pmod({salt}, {num_user_tasks}))"
        )
        num_tasks += num_user_tasks
    return df.repartitionById(num_tasks, expr(f"CASE {' '.join(cases)} END"))


def _build_bucketed_writer(
    df: DataFrame, buckets: int, row_counts: _RowCounts
) -> DataFrameWriter:
    return (
        _repartition_by_bucket(df, buckets, row_counts)
        .write.bucketBy(buckets, "user_id")
        .sortBy(*_get_sort_columns(df))
    )


def _collect_users_above(
    user_counts: DataFrame, threshold: int
) -> dict[int | None, int]:
    return dict(user_counts.filter(f"count > {threshold}").collect())


def _build_user_predicate(user_ids: Sequence[int | None]) -> str:
    in_predicate = is_in("user_id", sorted(set(user_ids) - {None}))
    return f"{in_predicate} OR user_id IS NULL" if None in user_ids else in_predicate


def _find_skewed_users(row_counts: _RowCounts, buckets: int) -> list[int | None]:
    """Return the users whose row count exceeds both the per-task target and the average bucket size.

    There are always fewer than ``buckets`` such users.
    """
    return [
        user_id
        for user_id, count in row_counts.large.items()
        if count > row_counts.total // buckets
    ]


class CatalogTable:
    """A table or view in the session catalog, with a name such as ``feed.events``."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.name = name
        self._quoted = quote_identifier(name)

    def beside(self, name: str) -> CatalogTable:
        """Return the table called ``name`` in the same database."""
        return CatalogTable(self._spark, ".".join([*self.name.split(".")[:-1], name]))

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self._spark.catalog.tableExists(self._quoted)

    def read(self) -> DataFrame:
        """Read all rows, using a bucketed scan unless there are skewed users. Raise if the table does not exist."""
        df = self._by_name()
        return self._as_plain_files() if self._crowded() else df

    def parts(self) -> list[DataFrame]:
        """Split the table by user into a bucketed scan of non-skewed users and a file scan of any skewed users.

        The files are sorted by user, so Parquet statistics let each scan skip the other's rows.
        """
        df = self._by_name()
        skewed_users = self._crowded()
        if not skewed_users:
            return [df]
        in_predicate = is_in("user_id", sorted(set(skewed_users) - {None}))
        is_null_skewed = None in skewed_users
        not_skewed = (
            f"NOT {in_predicate} AND user_id IS NOT NULL"
            if is_null_skewed
            else f"NOT {in_predicate} OR user_id IS NULL"
        )
        return [
            df.filter(not_skewed),
            self._as_plain_files().filter(_build_user_predicate(skewed_users)),
        ]

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream the existing rows and any later appends, as long as the location (:meth:`files`) is unchanged."""
        return reader.table(self._quoted)

    def files(self) -> Location:
        """Return the table's storage location, which changes on every publish. Raise ``ValueError`` for a view."""
        details = self._details()
        if "Location" not in details:
            raise ValueError(f"{self.name} has no files of its own")
        return Location(self._spark, details["Location"])

    def noted(self, name: str, default: object = None) -> object:
        """Return the table property stored by :meth:`note`, or ``default`` if it is not set."""
        json_value = self._properties().get(name)
        return default if json_value is None else json.loads(json_value)

    def note(self, name: str, value: object) -> None:
        """Store a small value as a JSON table property. It persists until the table is republished."""
        self._spark.sql(
            f"ALTER TABLE {self._quoted} SET TBLPROPERTIES ('{name}' = {literal(json.dumps(value))})"
        )

    def publish(self, df: DataFrame, base_dir: str, buckets: int | None = None) -> None:
        """Create or replace the table with ``df``, bucketed by ``user_id`` if it has that column.

        ``buckets`` defaults to the number of shuffle partitions. Data is written to a staging table in a new directory
        under ``base_dir``, which is renamed only once the write completes, so a failed run leaves the old table intact.
        The old files are not deleted, so jobs still reading them can finish. Raise ``FileExistsError`` if an existing
        table was not created by this method.
        """
        spark, (database, _, table_name) = self._spark, self.name.rpartition(".")
        buckets = get_shuffle_partitions(spark) if buckets is None else buckets
        if buckets < 1:
            raise ValueError("a table needs at least one bucket")
        self._refuse_if_foreign()
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")

        data_dir = Location(spark, base_dir).new_child(table_name)
        staging_table = self.beside(f"{table_name}_{uuid.uuid4().hex}")
        has_user_id = "user_id" in df.columns
        try:
            row_counts = (
                _sizes(_count_rows_by_user(df), buckets) if has_user_id else None
            )
            writer = (
                _build_bucketed_writer(df, buckets, row_counts)
                if has_user_id
                else df.write
            )
            writer.saveAsTable(
                staging_table._quoted, "parquet", path=data_dir.qualified()
            )
            staging_table.note(
                _SKEWED_USERS_PROPERTY,
                _find_skewed_users(row_counts, buckets) if has_user_id else [],
            )
        except Exception:
            spark.sql(f"DROP TABLE IF EXISTS {staging_table._quoted}")
            data_dir.remove()
            raise
        spark.sql(f"DROP TABLE IF EXISTS {self._quoted}")
        spark.sql(f"ALTER TABLE {staging_table._quoted} RENAME TO {self._quoted}")
        log.info("published %s from %s", self.name, data_dir)

    def fitted(self, df: DataFrame) -> DataFrame:
        """Reorder columns to match the published table. Raise ``SchemaError`` if names or types differ."""
        self._refuse_if_foreign()
        columns = dict(self._by_name().dtypes)
        if dict(df.dtypes) != columns:
            raise SchemaError(
                f"the rows do not have the columns of {self.name}; publish it anew to change those"
            )
        return df.select(*(f"`{name}`" for name in columns))

    def append(self, df: DataFrame) -> None:
        """Append rows with a matching schema to a published table's buckets, without rewriting existing files.

        Newly skewed users are recorded before the write, so that no reader loads all their rows in a single task.
        """
        df = self.fitted(df)
        if buckets := int(self._details().get("Num Buckets", 0)):
            new_counts = _count_rows_by_user(df)
            self.note(_SKEWED_USERS_PROPERTY, self._crowded_with(new_counts, buckets))
            df = _repartition_by_bucket(df, buckets, _sizes(new_counts, buckets))
        df.write.insertInto(self._quoted)

    def _crowded_with(self, new_counts: DataFrame, buckets: int) -> list[int | None]:
        """Return the users who will be skewed after the append.

        Users within the average bucket size in both the existing and the new rows do not need to be recounted.
        """
        existing_df = self._as_plain_files()
        existing_total = existing_df.count()
        new_total = _sum_counts(new_counts)
        rows_per_task = ROWS_PER_TASK.of(self._spark)
        if existing_total // buckets >= rows_per_task:
            existing_df = existing_df.filter(
                _build_user_predicate(
                    [
                        *self._crowded(),
                        *_collect_users_above(new_counts, new_total // buckets),
                    ]
                )
            )
        user_counts = (
            existing_df.groupBy("user_id")
            .count()
            .union(new_counts)
            .groupBy("user_id")
            .agg(*sum_columns("count"))
        )
        return list(
            _collect_users_above(
                user_counts, max(rows_per_task, (existing_total + new_total) // buckets)
            )
        )

    def _refuse_if_foreign(self) -> None:
        if self.exists() and _SKEWED_USERS_PROPERTY not in self._properties():
            raise FileExistsError(
                f"the table {self.name} was not published by this job; choose another name"
            )

    def _by_name(self) -> DataFrame:
        if not self.exists():
            raise ValueError(f"there is no table {self.name}")
        return self._spark.table(self._quoted)

    def _properties(self) -> dict[str, str]:
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._quoted}").collect())

    def _crowded(self) -> list[int | None]:
        return self.noted(_SKEWED_USERS_PROPERTY, [])

    def _details(self) -> dict[str, str]:
        return {
            name: value
            for name, value, _ in self._spark.sql(
                f"DESCRIBE EXTENDED {self._quoted}"
            ).collect()
        }

    def _as_plain_files(self) -> DataFrame:
        return self._spark.read.schema(self._by_name().schema).parquet(
            str(self.files())
        )
