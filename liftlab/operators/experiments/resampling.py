"""A/A testing by resampling: run Welch's t-test on repeated subsamples of two groups and summarise the p-values.

User rows are not replicated per iteration, and no group has to fit in a single task. Large groups are partitioned
into blocks and each sample is allocated across them. Each task samples from one block and returns partial moments,
which Spark merges by iteration before running the tests. The shuffle has one row per iteration and sampled block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    explode_rows,
    over_clause,
    struct,
)
from liftlab.functions.moments import merged_moments
from liftlab.functions.ratios import percentage
from liftlab.kernels.draws import (
    PARTIAL_MOMENTS_SCHEMA,
    draw,
    hypergeometric_split,
    subsample_moments,
)
from liftlab.operators.blocks import build_block_tasks, batch_iterations
from liftlab.operators.experiments.sampling import DEFAULT_SAMPLE_SIZE
from liftlab.operators.experiments.welch import (
    compute_pairwise_moments,
    moment_aggs,
    map_suffixes_to_groups,
    with_welch_test,
)
from liftlab.scratch import checkpoint

# Approximate number of draws in each batch of iterations.
_DRAWS_PER_BATCH = 1_250_000


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for resampling tests. ``sample_size`` is capped at half the size of the smaller group."""

    sample_size: int = DEFAULT_SAMPLE_SIZE
    iterations: int = 10_000
    alpha: float = 0.05
    seed: int = 42

    def __post_init__(self):
        if self.sample_size < 2 or self.iterations < 1 or not 0 < self.alpha < 1:
            raise ValueError(
                f"{self} needs two users per sample, one iteration and an alpha between 0 and 1"
            )

    @property
    def tolerated_pct(self) -> float:
        """Maximum percentage of significant tests allowed for an unbiased split: alpha plus three standard errors.

        There is no lower bound. Sampling without replacement gives the means a lower variance than the test assumes,
        so an unbiased split usually stays below alpha.
        """
        return 100 * (
            self.alpha + 3 * math.sqrt(self.alpha * (1 - self.alpha) / self.iterations)
        )


def _build_comparisons(
    df: DataFrame,
    config: ResamplingConfig,
    groups: Sequence[object] | None,
    by: Sequence[str],
) -> DataFrame:
    """Return one row per key and pair of groups, with all fields nested in the ``comparison`` struct."""
    if groups is None:
        moments = compute_pairwise_moments(df, "value", by)
    else:
        sides = map_suffixes_to_groups(groups)
        group_type = dict(df.dtypes)["exp_group"]
        labels = {
            f"group_{side}": f"CAST({literal(group)} AS {group_type})"
            for side, group in sides.items()
        }
        moments = df.groupBy(*by).agg(
            *aliased_columns(**labels, **moment_aggs("value", "exp_group", sides))
        )
    sample_size = f"least(least(n_a, n_b) DIV 2, {config.sample_size})"
    population_cols = ("group_a", "group_b", "n_a", "n_b", "mean_a", "mean_b")
    return moments.select(
        *aliased_columns(
            comparison=struct(*by, *population_cols, sample_size=sample_size)
        )
    )


def _build_work_orders(
    comparisons: DataFrame, config: ResamplingConfig, by: Sequence[str]
) -> DataFrame:
    """Return one row per comparison, side and iteration batch, skipping comparisons too small to sample."""
    sides = explode_rows(
        {"side": literal(side), "population": struct(*by, exp_group=f"group_{side}")}
        for side in "ab"
    )
    work_orders = comparisons.select("comparison", "comparison.*").filter(
        "sample_size >= 2"
    )
    work_orders = work_orders.select("*", *aliased_columns(size="sample_size"), sides)
    batch_size = f"greatest({_DRAWS_PER_BATCH} DIV greatest(sample_size, {DEFAULT_SAMPLE_SIZE}), 1)"
    return batch_iterations(
        work_orders,
        config.iterations,
        batch_size,
        config.seed,
        [*by, "group_a", "group_b", "side"],
    )


def draw_subsamples(
    df: DataFrame,
    value_col: str,
    config: ResamplingConfig,
    groups: Sequence[object] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Draw two samples per key and iteration, from the given ``groups`` or from every pair of groups.

    Each row has ``iteration``, the sample moments ``n_a``, ``mean_a``, ``var_a`` and their ``b`` equivalents, and a
    ``comparison`` struct with the keys, both groups, their population sizes and means, and ``sample_size``. Each
    comparison also gets one row with a null iteration, so those too small to sample still appear in reports.
    """
    df = checkpoint(
        df.select(
            *by, "exp_group", "user_id", *aliased_columns(value=f"double({value_col})")
        )
    )
    comparisons = checkpoint(_build_comparisons(df, config, groups, by))
    users = df.filter("value IS NOT NULL").select(
        *aliased_columns(population=struct(*by, "exp_group")), "user_id", "value"
    )
    tasks = build_block_tasks(
        users,
        _build_work_orders(comparisons, config, by),
        ["user_id"],
        "value",
        hypergeometric_split,
    )
    partial_moments = draw(
        tasks, subsample_moments, PARTIAL_MOMENTS_SCHEMA, keep=["comparison", "side"]
    )
    merge_aggs = aliased_columns(
        **merged_moments("side", "a"), **merged_moments("side", "b")
    )
    return (
        partial_moments.unionByName(comparisons, allowMissingColumns=True)
        .groupBy("comparison", "iteration")
        .agg(*merge_aggs)
    )


def aa_tests(
    df: DataFrame,
    value_col: str,
    config: ResamplingConfig,
    groups: Sequence[object] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the output of :func:`draw_subsamples` with Welch's ``t``, ``df`` and ``p_value`` columns added."""
    return with_welch_test(draw_subsamples(df, value_col, config, groups, by))


def flatten_aa_tests(tests: DataFrame) -> DataFrame:
    """Flatten the :func:`aa_tests` output for a single comparison to one row per iteration."""
    stat_cols = ("mean_a", "mean_b", "var_a", "var_b", "t", "df", "p_value")
    return tests.filter("iteration IS NOT NULL").select(
        "iteration", "comparison.sample_size", *stat_cols
    )


def significant_pct(alpha: float) -> str:
    """Return a SQL aggregate for the percentage of tests with p <= ``alpha``. Undefined tests count as not significant."""
    return percentage(f"count_if(p_value <= {literal(alpha)})", "count(iteration)")


def summarise_aa_tests(
    tests: DataFrame, config: ResamplingConfig, **extra_aggs: str
) -> DataFrame:
    """Aggregate :func:`aa_tests` output per comparison into ``significant_pct``, ``split_ok`` and ``extra_aggs``.

    ``significant_pct`` and ``split_ok`` are null for groups too small to sample.
    """
    pct_expr = significant_pct(config.alpha)
    aggs = {
        "significant_pct": pct_expr,
        "split_ok": f"{pct_expr} <= {literal(config.tolerated_pct)}",
        **extra_aggs,
    }
    return (
        tests.groupBy("comparison")
        .agg(*aliased_columns(**aggs))
        .select("comparison.*", *aggs)
    )


def summarise_aa_tests_with_uniformity(
    tests: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Extend :func:`summarise_aa_tests` with ``uniform_gap``, the p-values' Kolmogorov-Smirnov distance from uniform."""
    rank_cols = exprs(
        rank=f"row_number() {over_clause(['comparison'], 'p_value NULLS LAST')}",
        defined=f"nullif(count(p_value) {over_clause(['comparison'])}, 0)",
    )
    ks_distance = (
        "max(greatest(rank / defined - p_value, p_value - (rank - 1) / defined))"
    )
    return summarise_aa_tests(
        tests.withColumns(rank_cols), config, uniform_gap=ks_distance
    )


def compute_significance_rates(
    tests: DataFrame, alpha_pcts: Sequence[int]
) -> DataFrame:
    """Return ``significant_pct`` per comparison and ``alpha_pct``. All levels use the same :func:`aa_tests` output."""
    rates_expr = f"array({', '.join(significant_pct(pct / 100) for pct in alpha_pcts)})"
    alpha_rows = (
        {"alpha_pct": literal(pct), "significant_pct": f"shares[{i}]"}
        for i, pct in enumerate(alpha_pcts)
    )
    return (
        tests.groupBy("comparison")
        .agg(*aliased_columns(shares=rates_expr))
        .select("comparison.*", explode_rows(alpha_rows))
    )


def compute_power_curve(
    samples: DataFrame, lift_pcts: Sequence[int], alpha: float
) -> DataFrame:
    """Estimate statistical power from :func:`draw_subsamples` output, with all ``b`` values raised by each ``lift_pct``.

    A lift only scales a sample's mean and variance, so the same draws are reused for the whole curve.
    """
    lifted_mean = "mean_b * (1 + lift_pct / 100)"
    lifted_variance = "var_b * pow(1 + lift_pct / 100, 2)"
    samples_by_lift = samples.withColumns(
        exprs(lift_pct=f"explode({literal(lift_pcts)})")
    )
    tests = with_welch_test(
        samples_by_lift.withColumns(exprs(mean_b=lifted_mean, var_b=lifted_variance))
    )
    curve = tests.groupBy("comparison", "lift_pct").agg(
        *aliased_columns(power_pct=significant_pct(alpha))
    )
    return curve.select("comparison.*", "lift_pct", "power_pct").withColumns(
        exprs(mean_b=lifted_mean)
    )
