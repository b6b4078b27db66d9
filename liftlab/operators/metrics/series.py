"""Period comparisons and correlations for long-format time series (``metric``, ``day``, ``value``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    exprs,
    literal,
    create_single_row_df,
    aliased_columns,
    explode_rows,
    over_clause,
    add_placeholder_rows,
)
from liftlab.functions.moments import correlation
from liftlab.functions.ratios import percent_change
from liftlab.operators.pairs import pair_rows_by_label
from liftlab.periods import Period

_CORRELATION_AGGS = {
    "days": "count(value_a, value_b)",
    "corr": correlation("value_a", "value_b"),
}


def unpivot_metrics(
    df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ("day",)
) -> DataFrame:
    """Unpivot metric columns to one row per key and ``metric``, with ``value`` cast to double. Nulls are kept."""
    return df.select(
        *keys,
        explode_rows(
            {"metric": literal(name), "value": f"double({name})"} for name in metrics
        ),
    )


def label_periods(series: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Emit each row once per period that contains its day, with the period's name in ``period``."""
    label_exprs = ", ".join(
        f"if({period.covers()}, {literal(name)}, NULL)"
        for name, period in periods.items()
    )
    keys = [column for column in series.columns if column not in ("day", "value")]
    return series.select(
        *keys,
        *aliased_columns(period=f"explode(array_compact(array({label_exprs})))"),
        "day",
        "value",
    )


def rank_changes(
    daily_metrics: DataFrame, metrics: Sequence[str], pre: Period, post: Period
) -> DataFrame:
    """Compute each metric's pre- and post-period means and rank the metrics by absolute percent change."""
    series = add_placeholder_rows(
        unpivot_metrics(daily_metrics, metrics), "metric", metrics
    )
    mean_aggs = aliased_columns(
        pre_mean=f"avg(value) FILTER (WHERE {pre.covers()})",
        post_mean=f"avg(value) FILTER (WHERE {post.covers()})",
    )
    return (
        series.groupBy("metric")
        .agg(*mean_aggs)
        .withColumns(exprs(change_pct=percent_change("pre_mean", "post_mean")))
        .withColumns(
            exprs(
                position=f"row_number() {over_clause(order='abs(change_pct) DESC NULLS LAST, metric')}"
            )
        )
    )


def compute_correlation_matrix(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, using rows where both are non-null."""
    # An all-null row does not affect the aggregates and keeps the matrix complete when the input is empty.
    pairs = df.select(*metrics).unionByName(
        create_single_row_df(df.sparkSession), allowMissingColumns=True
    )
    for side in "ab":
        metric_rows = (
            {f"metric_{side}": literal(name), f"value_{side}": f"double({name})"}
            for name in metrics
        )
        pairs = pairs.select("*", explode_rows(metric_rows))
    return pairs.groupBy("metric_a", "metric_b").agg(
        *aliased_columns(**_CORRELATION_AGGS)
    )


def compute_series_correlations(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each metric pair per key, omitting pairs with no days in common."""
    pairs = pair_rows_by_label(
        series.select(*by, "day", "metric", "value"), "metric", [*by, "day"]
    )
    return pairs.groupBy(*by, "metric_a", "metric_b").agg(
        *aliased_columns(**_CORRELATION_AGGS)
    )
