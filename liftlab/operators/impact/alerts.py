"""Z-score anomaly detection for daily series against a baseline period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, literal, aliased_columns, over_clause
from liftlab.functions.ratios import ratio
from liftlab.periods import Period


def detect_zscore_anomalies(
    series: DataFrame, keys: Sequence[str], baseline: Period, threshold: float = 3.0
) -> DataFrame:
    """Return the days after ``baseline`` whose absolute z-score, relative to the baseline, exceeds ``threshold``.

    Series with fewer than three baseline values, or a constant baseline, produce no anomalies.
    """

    def baseline_agg(agg_func: str) -> str:
        return f"{agg_func}(if({baseline.covers()}, value, NULL)) {over_clause(keys)}"

    has_valid_baseline = f"{baseline_agg('count')} >= 3 AND {baseline_agg('min')} < {baseline_agg('max')}"
    stat_cols = aliased_columns(
        pre_mean=baseline_agg("avg"),
        pre_sd=f"if({has_valid_baseline}, {baseline_agg('stddev_samp')}, NULL)",
    )
    scored = series.select(*keys, "day", "value", *stat_cols).withColumns(
        exprs(z=ratio("value - pre_mean", "pre_sd"))
    )
    return scored.filter(
        f"day > {literal(baseline.last)} AND abs(z) > {literal(threshold)} AND NOT isnan(z)"
    )
