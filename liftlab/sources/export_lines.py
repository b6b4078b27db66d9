"""Parsing of exported event lines: five tab-separated fields, no quoting, and ``\\N`` for null.

Spark's CSV reader trims, unquotes and infers timestamp formats, all of which would let malformed lines through.
Fields are therefore validated against strict patterns before being cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    columns_without_inlining,
    exprs,
    literal,
    aliased_columns,
)
from liftlab.sources.schemas import EVENT_COLUMNS, validate_schema

IS_VALID = "(status = 'ok')"

_SEPARATOR = literal("\t")
_NULL_FIELD = literal(r"\N")
_INTEGER_COLUMNS = ("user_id", "post_id", "exp_group")
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _typed(field: str, dtype: str) -> str:
    """Build a SQL expression that casts ``field`` to ``dtype``, yielding null for the null marker or invalid input."""
    if dtype == "string":
        return f"nullif({field}, {_NULL_FIELD})"
    pattern = _TIMESTAMP_PATTERN if dtype == "timestamp_ntz" else _INTEGER_PATTERN
    return f"if({field} RLIKE {literal(pattern)}, try_cast({field} AS {dtype}), NULL)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``status``, the five event columns and ``day``.

    ``status`` is the first match among ``bad_shape`` (null line, or not five fields), ``bad_number``,
    ``bad_time`` (including a null time) and ``ok``. The event columns are null unless the status is ``ok``.
    """
    validate_schema(lines, {"line": "string"}, "export lines")
    raw_fields = {
        name: f"get(fields, {index})" for index, name in enumerate(EVENT_COLUMNS)
    }
    has_invalid_number = " OR ".join(
        f"({name} IS NULL AND {raw_fields[name]} != {_NULL_FIELD})"
        for name in _INTEGER_COLUMNS
    )
    status = f"""CASE
        WHEN NOT array_size(fields) <=> {len(raw_fields)} THEN 'bad_shape'
        WHEN {has_invalid_number} THEN 'bad_number'
        WHEN time IS NULL THEN 'bad_time'
        ELSE 'ok' END"""
    return (
        lines.select("*", columns_without_inlining(fields=f"split(line, {_SEPARATOR})"))
        .select(
            "*",
            columns_without_inlining(
                **{
                    name: _typed(raw_fields[name], dtype)
                    for name, dtype in EVENT_COLUMNS.items()
                }
            ),
        )
        .withColumns(exprs(status=status))
        .select(
            *lines.columns,
            "status",
            *aliased_columns(
                **{name: f"if({IS_VALID}, {name}, NULL)" for name in raw_fields}
            ),
        )
        .withColumns(exprs(day="date(time)"))
    )
