"""Bootstrap confidence intervals for pooled CTR. Resampling is by user, since a user's views are not independent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.actions import CTR
from liftlab.functions.expressions import literal, aliased_columns, struct, sum_columns
from liftlab.functions.ratios import ratio
from liftlab.kernels.draws import (
    RESAMPLED_TOTALS_SCHEMA,
    draw,
    multinomial_split,
    resampled_totals,
)
from liftlab.operators.blocks import build_block_tasks, batch_iterations
from liftlab.scratch import checkpoint

_MIN_USERS = 10
_RESAMPLES_PER_BATCH = 1250


def bootstrap_pooled_ctr_intervals(
    values: DataFrame, resamples: int = 10_000, alpha: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return each group's count of ``users`` with views, its pooled CTR and a percentile bootstrap interval.

    Users with the same likes and views are interchangeable, so a resample only needs a draw count for each distinct
    (likes, views) pair. This is an exact multinomial bootstrap whose cost scales with distinct pairs rather than users.
    The interval is null for groups with fewer than ten users.
    """
    frequencies = values.filter("views > 0").groupBy(
        *aliased_columns(population="exp_group"), "likes", "views"
    )
    frequencies = checkpoint(frequencies.agg(*aliased_columns(users="count(*)")))
    pooled_ctr = aliased_columns(ctr=ratio("sum(users * likes)", "sum(users * views)"))
    group_stats = frequencies.groupBy("population").agg(
        *sum_columns("users"), *pooled_ctr
    )

    eligible_groups = group_stats.filter(f"users >= {_MIN_USERS}").selectExpr(
        "population", "users AS size"
    )
    work_orders = batch_iterations(
        eligible_groups, resamples, str(_RESAMPLES_PER_BATCH), seed, ["population"]
    )
    member_expr = struct("likes", "views", "users")
    tasks = build_block_tasks(
        frequencies,
        work_orders,
        ["likes", "views"],
        member_expr,
        multinomial_split,
        weight="users",
    )
    partial_totals = draw(
        tasks, resampled_totals, RESAMPLED_TOTALS_SCHEMA, keep=["population"]
    )
    totals = partial_totals.groupBy("population", "iteration").agg(
        *sum_columns("likes", "views")
    )
    quantiles = literal([alpha / 2, 1 - alpha / 2])
    bounds = totals.groupBy("population").agg(
        *aliased_columns(bounds=f"percentile({CTR}, {quantiles})")
    )
    return group_stats.join(bounds, "population", "left").selectExpr(
        "population AS exp_group",
        "users",
        "ctr",
        "bounds[0] AS ctr_lower",
        "bounds[1] AS ctr_upper",
    )
