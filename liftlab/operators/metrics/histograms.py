"""Histograms as DataFrames, with fixed or automatically chosen bins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    is_finite,
    literal,
    create_single_row_df,
    aliased_columns,
    sum_columns,
)
from liftlab.operators.ordered import quantile_agg, with_running_totals
from liftlab.operators.skew import spread
from liftlab.scratch import checkpoint

# A single outlier can result in millions of bins, so empty bins are generated in chunks.
_BINS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``. Each includes its lower edge; the last includes both edges."""

    low: float
    high: float
    count: int

    def __post_init__(self):
        if self.count < 1 or self.low > self.high:
            raise ValueError(f"{self} holds no values")

    def number_of(self, value: str) -> str:
        """Build a SQL expression for the zero-based bin index of an in-range value."""
        position = f"try_divide({self.count} * ({value} - {literal(self.low)}), {literal(self.high - self.low)})"
        return f"int(least(floor(coalesce({position}, 0)), {self.count - 1}))"

    def edge(self, bin_index: str) -> str:
        """Build a SQL expression for the lower edge of a bin."""
        return f"{literal(self.low)} + {literal(self.high - self.low)} * double({bin_index}) / {self.count}"


def compute_value_counts(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each finite value per key, as ``value`` and ``count`` columns."""
    return (
        df.filter(is_finite(value))
        .groupBy(*by, *aliased_columns(value=f"double({value})"))
        .count()
    )


def choose_bins(counts: DataFrame) -> Bins:
    """Choose bins spanning :func:`compute_value_counts` output, by the finer of the Sturges and Freedman-Diaconis rules."""
    iqr_expr = f"{quantile_agg('value', 'count', 0.75)} - {quantile_agg('value', 'count', 0.25)}"
    cumulative_counts = with_running_totals(counts, "value", ["count"])
    [(n, low, high, iqr)] = cumulative_counts.selectExpr(
        "sum(count)", "min(value)", "max(value)", iqr_expr
    ).collect()
    if low == high:
        return Bins(low or 0.0, high or 0.0, 1)
    freedman_diaconis_bins = (high - low) * math.cbrt(n) / (2 * iqr) if iqr else 0
    return Bins(low, high, math.ceil(max(math.log2(n) + 1, freedman_diaconis_bins)))


def compute_histogram(
    df: DataFrame, value: str, by: Sequence[str] = (), bins: Bins | None = None
) -> DataFrame:
    """Count the values in each bin, including empty bins. All keys share the same bins, so they can be compared."""
    counts = compute_value_counts(df, value, by)
    if by or bins is None:
        counts = checkpoint(counts)
    bins = bins or choose_bins(counts)

    keys = (
        counts.select(*by).distinct() if by else create_single_row_df(df.sparkSession)
    )
    chunk_starts = keys.select(
        *by,
        *aliased_columns(
            first=f"explode(sequence(0, {bins.count - 1}, {_BINS_PER_CHUNK}))"
        ),
    )
    bin_indices = (
        f"explode(sequence(first, least(first + {_BINS_PER_CHUNK}, {bins.count}) - 1))"
    )
    empty_bins = (
        spread(chunk_starts) if bins.count > _BINS_PER_CHUNK else chunk_starts
    ).select(*by, *aliased_columns(bin=bin_indices, count="0"))
    in_range_counts = counts.filter(
        f"value BETWEEN {literal(bins.low)} AND {literal(bins.high)}"
    )
    binned_counts = in_range_counts.select(
        *by, *aliased_columns(bin=bins.number_of("value")), "count"
    )
    totals = (
        binned_counts.unionByName(empty_bins)
        .groupBy(*by, "bin")
        .agg(*sum_columns("count"))
    )
    return totals.select(
        *by,
        "bin",
        *aliased_columns(bin_low=bins.edge("bin"), bin_high=bins.edge("bin + 1")),
        "count",
    )
