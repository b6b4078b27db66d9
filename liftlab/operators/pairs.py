"""Pairwise comparisons between labels, such as experiment groups or metric names.

Only aggregated rows are paired, one per label, never the underlying users or events. The cost therefore scales
with the number of comparisons reported rather than the size of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import aliased_columns, struct


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode the sorted array ``array_col`` into columns ``a`` and ``b``, pairing each element with every later one."""
    other_cols = [column for column in df.columns if column != array_col]
    exploded = df.selectExpr("*", f"posexplode({array_col}) AS (place, a)")
    return exploded.selectExpr(
        *other_cols,
        "a",
        f"explode(slice({array_col}, place + 2, size({array_col}))) AS b",
    )


def pair_rows_by_label(
    summaries: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pair rows within each ``by`` group, suffixing their columns with ``_a`` (the lower label) and ``_b``.

    Rows must be unique on ``by`` and ``label_col``.
    """
    paired_cols = [
        label_col,
        *(column for column in summaries.columns if column not in (label_col, *by)),
    ]
    grouped = summaries.groupBy(*by).agg(
        *aliased_columns(members=f"sort_array(collect_list({struct(*paired_cols)}))")
    )
    suffixed_exprs = [
        f"{side}.{column} AS {column}_{side}" for column in paired_cols for side in "ab"
    ]
    return explode_pairs(grouped, "members").selectExpr(*by, *suffixed_exprs)
