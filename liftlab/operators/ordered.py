"""Distributed running totals, exact quantiles and random orderings for data too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    over_clause,
    struct,
    sum_columns,
)
from liftlab.scratch import checkpoint
from liftlab.session import get_shuffle_partitions

_BANDS_PER_OCTAVE = 256
_MIN_EXPONENT = -1075
# Bands (range buckets) are hash partitioned, so several are needed per task to balance the load.
_BANDS_PER_TASK = 8


def value_band_expr(value_col: str) -> str:
    """Return SQL for a band number that is non-decreasing in ``value_col``. Bands are log-scaled and 0.3% wide."""
    magnitude = (
        f"floor((log2(abs({value_col})) - ({_MIN_EXPONENT})) * {_BANDS_PER_OCTAVE})"
    )
    return f"coalesce(bigint(sign({value_col})) * {magnitude}, 0)"


def hash_band_expr(hash_col: str, min_bands: int) -> str:
    """Return SQL that maps a 64-bit hash to one of at least ``min_bands`` equally likely bands, preserving order."""
    return f"shiftright({hash_col}, {64 - max(min_bands - 1, 1).bit_length()})"


def with_running_totals(
    df: DataFrame,
    order_by: str,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
    band: str | None = None,
) -> DataFrame:
    """Add each weight's cumulative sum in ``order_by`` order (``<weight>_upto``) and total (``<weight>_total``) per key.

    Rows are sorted in parallel within narrow bands of ``order_by``. Only the band totals are combined in one task.
    ``band`` overrides :func:`value_band_expr` and must also be non-decreasing in ``order_by``. ``df`` is read twice.
    """
    df = df.withColumns(exprs(part=struct(*by, band=band or value_band_expr(order_by))))
    partition_cols = [f"part.{column}" for column in by]
    offset_exprs = {
        f"{weight}_before": f"sum({weight}) {over_clause(partition_cols, 'part.band')} - {weight}"
        for weight in weight_cols
    }
    total_exprs = {
        f"{weight}_total": f"sum({weight}) {over_clause(partition_cols)}"
        for weight in weight_cols
    }
    offsets = (
        df.groupBy("part")
        .agg(*sum_columns(*weight_cols))
        .select("part", *aliased_columns(**offset_exprs, **total_exprs))
    )

    cumulative_exprs = {
        f"{weight}_upto": f"{weight}_before + sum({weight}) {over_clause(['part'], order_by)}"
        for weight in weight_cols
    }
    temp_cols = ["part", *(f"{weight}_before" for weight in weight_cols)]
    return (
        df.join(offsets, "part").withColumns(exprs(**cumulative_exprs)).drop(*temp_cols)
    )


def with_running_totals_by_hash(
    df: DataFrame,
    weight_col: str,
    by: Sequence[str] = (),
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`with_running_totals` ordered by the 64-bit hash column ``ticket``, then by ``tiebreakers``.

    Each key is distributed across all shuffle partitions. The result does not depend on the partition count.
    """
    band = hash_band_expr(
        "ticket", _BANDS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    return with_running_totals(
        df, ", ".join(["ticket", *tiebreakers]), [weight_col], by, band
    )


def number_rows_by_hash(
    df: DataFrame, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``ticket`` with ``position``, a gapless 1-based row number per key, and ``positions``, the key's row count.

    ``id_col`` identifies rows within a key and breaks ties. ``df`` is read twice.
    """
    totals = with_running_totals_by_hash(
        df.withColumns(exprs(place="1L")), "place", by, [id_col]
    )
    return totals.select(
        *df.drop("ticket").columns,
        *aliased_columns(positions="place_total", position="place_upto"),
    )


def quantile_agg(value_col: str, weight_col: str, quantile: float) -> str:
    """Return a SQL aggregate for the exact, linearly interpolated quantile over :func:`with_running_totals` output."""
    rank = f"(({weight_col}_total - 1) * {literal(float(quantile))})"
    lower = f"min({value_col}) FILTER (WHERE {weight_col}_upto > floor({rank}))"
    upper = f"min({value_col}) FILTER (WHERE {weight_col}_upto > ceil({rank}))"
    return f"({lower} + ({upper} - {lower}) * max({rank} % 1))"


def compute_medians(
    df: DataFrame, value_col: str, by: Sequence[str], size: str | None = None
) -> DataFrame:
    """Compute the exact ``median_<value_col>`` per key, averaging the two middle values for an even count.

    Equal values are pre-aggregated on the map side, and ``df`` is read once. If given, ``size`` names an extra
    output column for the key's row count.
    """
    value_counts = checkpoint(
        df.groupBy(*by, value_col).agg(*aliased_columns(ties="count(*)"))
    )
    aggs = {f"median_{value_col}": quantile_agg(value_col, "ties", 0.5)} | (
        {size: "sum(ties)"} if size else {}
    )
    return (
        with_running_totals(value_counts, value_col, ["ties"], by)
        .groupBy(*by)
        .agg(*aliased_columns(**aggs))
    )
