"""Helpers for converting between Python values, SQL expression strings and columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from numbers import Integral, Real

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """Format a number, string, date, naive datetime, ``None`` or a collection of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"array({sql_literals(value)})"


def sql_literals(values: Iterable[object]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def quote_identifier(name: str) -> str:
    """Quote each part of a qualified name like ``feed.events``, so any word is a valid database or table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether ``value`` is in ``choices``. Always false if ``choices`` is empty."""
    in_list = sql_literals(choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. False for null, NaN and infinities."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def struct(*columns: str, **fields: str) -> str:
    """Build a struct from columns and named expressions. As a join key it is null-safe, like a grouping key."""
    field_exprs = {**{column: column for column in columns}, **fields}
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in field_exprs.items())
        + ")"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per expression, for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def exprs(**expressions: str) -> dict[str, Column]:
    """Return a name-to-column mapping of the expressions, for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name. Empty or all-null input sums to 0."""
    return aliased_columns(
        **{column: f"coalesce(sum({column}), 0)" for column in columns}
    )


def over_clause(
    partition_by: Iterable[str] = (), order: str = "", frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    keys = ", ".join(partition_by)
    clauses = [keys and f"PARTITION BY {keys}", order and f"ORDER BY {order}", frame]
    return f"OVER ({' '.join(filter(None, clauses))})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Return a generator that expands each input row into one row per mapping of column names to expressions."""
    return F.expr("inline(array(" + ", ".join(struct(**row) for row in rows) + "))")


def columns_without_inlining(**expressions: str) -> Column:
    """Like :func:`aliased_columns`, but use a generator so Spark cannot inline costly expressions into filters."""
    return explode_rows([expressions])


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns."""
    return spark.range(0, 1, 1, 1).select()


def add_placeholder_rows(
    df: DataFrame, label_col: str, labels: Iterable[object]
) -> DataFrame:
    """Append one row per label, with nulls in all other columns, so that labels without data are still reported."""
    placeholder_df = create_single_row_df(df.sparkSession).selectExpr(
        f"explode({literal(labels)}) AS `{label_col}`"
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)
