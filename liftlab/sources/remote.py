"""Parallel JDBC reads of remote tables, with filters and column pruning pushed down to the database.

Spark's built-in JDBC partitioning splits a column into equal strides between two bounds, which skews badly on a log: a
few unset clocks extend the time range back to 1970, and all other rows land in the last stride. Instead, the database
counts rows per range, oversized ranges are subdivided, and adjacent ranges are merged into partitions (*slices*) of
roughly equal size. If a single value, including null, exceeds the partition size, it is split on the next column.
Planning fetches only aggregates and uses only standard SQL.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    TimestampNTZType,
)

from liftlab.settings import REMOTE_CONNECTIONS, REMOTE_SLICE_ROWS

log = logging.getLogger(__name__)

# Spark properties with this prefix are passed as JDBC connection options, such as `user`, `password` and `driver`.
OPTION_PREFIX = "spark.liftlab.jdbc."

# Timestamps are wall-clock times, and some databases return the entire result set at once unless a fetch size is set.
_DEFAULT_JDBC_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
_RANGES_PER_QUERY = 64


class _Range(NamedTuple):
    low: int | date
    high: int | date
    rows: int


def _to_sql_literal(value: int | date) -> str:
    return f"'{value}'" if isinstance(value, date) else str(value)


def _is_integral_type(dtype: DataType) -> bool:
    return (
        isinstance(dtype, IntegralType)
        or isinstance(dtype, DecimalType)
        and dtype.scale == 0
    )


def _merge_adjacent_ranges(ranges: Iterator[_Range], max_rows: int) -> list[_Range]:
    """Merge adjacent ranges as long as their combined row count does not exceed ``max_rows``."""
    merged = []
    for current in ranges:
        if merged and merged[-1].rows + current.rows <= max_rows:
            merged[-1] = _Range(
                merged[-1].low, current.high, merged[-1].rows + current.rows
            )
        else:
            merged.append(current)
    return merged


class JdbcTable:
    """A table read over JDBC. Each partition is a separate query, so rows should not change while a job reads them."""

    def __init__(self, spark: SparkSession, url: str, name: str):
        jdbc_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(OPTION_PREFIX)
        }
        self._options = _DEFAULT_JDBC_OPTIONS | {
            key.removeprefix(OPTION_PREFIX): value for key, value in jdbc_conf.items()
        }
        self._spark = spark
        self._url = url
        self._name = name
        self._most_rows = REMOTE_SLICE_ROWS.of(spark)
        self._fields = {field.name.lower(): field for field in self._scan(name).schema}

    def read(
        self, columns: Mapping[str, str], partition_columns: Sequence[str]
    ) -> DataFrame:
        """Read all columns, lowercasing their names.

        Numeric types vary between databases, so numeric columns are cast to the types given in ``columns``.
        """
        predicates = self.slices(partition_columns)
        num_connections = REMOTE_CONNECTIONS.of(self._spark)
        log.info("reading %s in %d slices", self._name, len(predicates))
        # Assign partitions to tasks round-robin, so that a narrow date filter still leaves work for every task.
        interleaved = [
            predicate
            for offset in range(num_connections)
            for predicate in predicates[offset::num_connections]
        ]
        df = self._scan(self._name, interleaved).toDF(*self._fields)
        for name, field in self._fields.items():
            is_integral = columns.get(name) in ("int", "bigint") and _is_integral_type(
                field.dataType
            )
            if (
                is_integral
                or columns.get(name) == "double"
                and isinstance(field.dataType, NumericType)
            ):
                df = df.withColumn(name, df[name].cast(columns[name]))
        return df.coalesce(num_connections)

    def slices(self, partition_columns: Sequence[str]) -> list[str]:
        """Return partition predicates such that every row, even one inserted later, matches exactly one.

        Only the integral, date and timestamp columns in ``partition_columns`` are used, in the order given. A
        partition exceeds the size limit only if its rows have identical values in all of those columns.
        """
        dialect = getattr(
            self._spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self._url)
        fields = [
            self._fields[name] for name in partition_columns if name in self._fields
        ]
        range_fields = [
            field
            for field in fields
            if _is_integral_type(field.dataType)
            or field.dataType in (DateType(), TimestampNTZType())
        ]
        return list(
            self._cut(
                "1 = 1", [dialect.quoteIdentifier(field.name) for field in range_fields]
            )
        )

    def _cut(self, predicate: str, columns: Sequence[str]) -> Iterator[str]:
        if not columns:
            yield predicate
            return
        column, *remaining_columns = columns
        aggregates = f"MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS known, COUNT(*) AS total"
        [(low, high, non_null_count, total)] = self._ask(
            f"SELECT {aggregates} FROM {self._name} WHERE {predicate}"
        )
        if total <= self._most_rows or not non_null_count:
            yield from self._cut(
                predicate, remaining_columns if total > self._most_rows else []
            )
            return
        ranges = _merge_adjacent_ranges(
            self._ranges(predicate, column, _Range(low, high, non_null_count)),
            self._most_rows,
        )
        boundaries = [_to_sql_literal(subrange.low) for subrange in ranges[1:]]
        lower_bounds = [
            f"{column} IS NOT NULL",
            *(f"{column} >= {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [*(f" AND {column} < {boundary}" for boundary in boundaries), ""]
        row_counts = {
            lower + upper: subrange.rows
            for lower, upper, subrange in zip(lower_bounds, upper_bounds, ranges)
        }
        for condition, row_count in {
            **row_counts,
            f"{column} IS NULL": total - non_null_count,
        }.items():
            yield from self._cut(
                f"{predicate} AND {condition}",
                remaining_columns if row_count > self._most_rows else [],
            )

    def _ranges(
        self, predicate: str, column: str, value_range: _Range
    ) -> Iterator[_Range]:
        """Recursively split a range into ordered subranges that each fit in a partition or hold a single value."""
        low, high, row_count = value_range
        if row_count <= self._most_rows or low == high:
            yield value_range
            return
        bin_edges = sorted(
            {
                low + (high - low) * step // _RANGES_PER_QUERY
                for step in range(_RANGES_PER_QUERY)
            }
        )
        when_clauses = " ".join(
            f"WHEN {column} <= {_to_sql_literal(edge)} THEN {index}"
            for index, edge in enumerate(bin_edges)
        )
        histogram_query = f"""
            SELECT MIN(item) AS low, MAX(item) AS high, COUNT(*) AS total FROM (
                SELECT {column} AS item, CASE {when_clauses} ELSE -1 END AS rung FROM {self._name}
                WHERE {predicate} AND {column} >= {_to_sql_literal(low)} AND {column} <= {_to_sql_literal(high)}
            ) placed GROUP BY rung"""
        for subrange in sorted(self._ask(histogram_query)):
            yield from self._ranges(predicate, column, _Range(*subrange))

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )

    def _ask(self, query: str) -> list[tuple]:
        return self._scan(f"({query}) answer").collect()
