"""Utilities for document spans: zero-based, half-open ranges ``[start, end)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from liftlab.functions.expressions import exprs, aliased_columns, over_clause, struct
from liftlab.llm.documents import DOC_KEY, select_keyed_rows
from liftlab.operators.skew import join_lookup

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
SPANS_OR_EMPTY = "coalesce(spans, array())"
TOTAL_SPAN_LENGTH = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
)
# The decoder consumes a leading byte order mark, so prepend one to each segment to preserve any in the text itself.
_UTF32_BE_BOM = "X'0000FEFF'"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per ``DOC_KEY``."""
    is_run_start = f"coalesce(start > max(end) {over_clause(DOC_KEY, 'start', PRECEDING_ROWS_FRAME)}, true)"
    longest_per_start = spans.groupBy(*DOC_KEY, "start").agg(
        *aliased_columns(end="max(end)")
    )
    runs = longest_per_start.withColumns(exprs(opens=is_run_start)).withColumns(
        exprs(run=f"count_if(opens) {over_clause(DOC_KEY, 'start')}")
    )
    merged = runs.groupBy(*DOC_KEY, "run").agg(
        *aliased_columns(start="int(min(start))", end="int(max(end))")
    )
    return merged.groupBy(*DOC_KEY).agg(
        *aliased_columns(spans="sort_array(collect_list(struct(start, end)))")
    )


def _gaps_expr(value_expr: str, unit_size: int, decode: Callable[[str], str]) -> str:
    start = f"coalesce({unit_size} * get(spans, at - 1).end, 0)"
    end = f"coalesce({unit_size} * get(spans, at).start, length(whole))"
    gaps = f"transform(sequence(0, size(spans)), at -> {struct(start=start, end=end)})"
    segments = f"transform({gaps}, gap -> {decode('substring(whole, gap.start + 1, gap.end - gap.start)')})"
    # Bind the value to a lambda variable so that it is evaluated once rather than once per segment.
    return f"transform(array({value_expr}), whole -> {segments})[0]"


def outside_spans_expr(value_expr: str) -> str:
    """Build SQL for the segments of a string or binary value that lie outside its ``spans``, as an array of strings."""
    return _gaps_expr(value_expr, 1, lambda segment: f"string({segment})")


def text_outside_spans_expr(text_expr: str) -> str:
    """Like :func:`outside_spans_expr`, for text with many spans. Fixed-width UTF-32 avoids a scan to each offset."""
    return _gaps_expr(
        f"encode({text_expr}, 'UTF-32')",
        4,
        lambda segment: f"decode(concat({_UTF32_BE_BOM}, {segment}), 'UTF-32')",
    )


def rewrite_documents(docs: DataFrame, spans: DataFrame, text_expr: str) -> DataFrame:
    """Replace the text of each document that has ``spans`` with the result of the SQL expression ``text_expr``."""
    joined = join_lookup(
        select_keyed_rows(docs).drop("text"),
        spans.select(*DOC_KEY, "spans"),
        DOC_KEY,
        "left",
    )
    new_row = col("row").withField(
        "text", expr(f"if(spans IS NULL, text, {text_expr})")
    )
    return (
        joined.withColumn("text", col("row.text"))
        .select(new_row.alias("row"))
        .select("row.*")
    )
