"""Change point detection for level shifts, using optimal partitioning (Jackson et al., 2005).

Each series is one row, bounded in size by the number of days, and the search is quadratic in that number. It runs in
NumPy because Spark would evaluate each step in interpreted mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.arrays import (
    array_mean,
    array_sum,
    array_has_variation,
    array_prefix_sums,
)
from liftlab.functions.expressions import (
    columns_without_inlining,
    literal,
    aliased_columns,
)
from liftlab.kernels.partitioning import find_optimal_changepoints


def detect_level_segments(
    series: DataFrame, min_days: int = 3, penalty: float = 3.0
) -> DataFrame:
    """Split each history into constant-level segments: ``segment``, ``first_day``, ``last_day``, ``days``, ``level``.

    Minimises the sum of squared deviations from the segment means, divided by the noise variance, plus
    ``penalty * ln(n)`` per change point, where ``n`` is the number of values. The noise variance is estimated as half
    the mean squared first difference, which is robust to a few level shifts. Ties go to the earliest change points.
    Each segment has at least ``min_days`` values; shorter or constant histories are dropped.
    """
    if min_days < 1 or penalty < 0:
        raise ValueError(
            "a segment needs at least one day, and a cut cannot have a negative penalty"
        )
    keys = series.drop("history").columns
    diffs = "zip_with(slice(scaled, 1, n - 1), slice(scaled, 2, n), (one, next) -> next - one)"
    segments = "transform(slice(cuts, 2, n), (end, at) -> slice(history, cuts[at] + 1, end - cuts[at]))"
    cost_cols = columns_without_inlining(
        totals=array_prefix_sums("scaled"),
        squares=array_prefix_sums("scaled", "x * x"),
        noise=f"{array_sum(diffs, 'x * x')} / (2 * (n - 1))",
        cut_cost=f"{literal(float(penalty))} * ln(n)",
    )
    segment_cols = aliased_columns(
        segment="place + 1",
        first_day="part[0].day",
        last_day="element_at(part, -1).day",
        days="bigint(size(part))",
        level=array_mean("part.value"),
    )
    # Halve before subtracting to avoid overflow on very large doubles.
    half_range = "array_max(history.value) / 2 - array_min(history.value) / 2"
    return (
        series.filter(
            f"size(history) >= {min_days} AND {array_has_variation('history.value')}"
        )
        .select(
            "*",
            columns_without_inlining(
                n="size(history)", reach=f"nullif({half_range}, 0)"
            ),
        )
        .select(
            "*",
            columns_without_inlining(
                scaled="transform(history, x -> (x.value / 2 - history[0].value / 2) / reach)"
            ),
        )
        .select("*", cost_cols)
        .select(
            "*",
            find_optimal_changepoints(
                "totals", "squares", "noise", "cut_cost", min_days
            ).alias("cuts"),
        )
        .selectExpr(*keys, f"posexplode({segments}) AS (place, part)")
        .select(*keys, *segment_cols)
    )
