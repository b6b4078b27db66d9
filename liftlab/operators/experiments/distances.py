"""Nonparametric comparisons of two groups' distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.distributions import chi_square_p_value
from liftlab.functions.expressions import exprs, literal, aliased_columns, sum_columns
from liftlab.functions.ratios import ratio
from liftlab.operators.experiments.welch import map_suffixes_to_groups
from liftlab.operators.metrics.histograms import compute_value_counts
from liftlab.operators.ordered import with_running_totals
from liftlab.operators.pairs import pair_rows_by_label
from liftlab.operators.skew import join_lookup
from liftlab.scratch import checkpoint

# Critical value of the Kolmogorov distribution at the 5% significance level.
_KS_CRITICAL_VALUE = 1.358


def compute_ks_distances(values: DataFrame, value_column: str) -> DataFrame:
    """Return the two-sample Kolmogorov-Smirnov ``distance``, its location and its significance for each group pair.

    Empirical CDFs are compared as exact fractions, so ``at_<value_column>`` is the smallest value at which the
    distance is attained.
    """
    pair_keys = ["group_a", "group_b"]
    counts = checkpoint(compute_value_counts(values, value_column, ["exp_group"]))
    pairs = pair_rows_by_label(
        counts.selectExpr("exp_group AS group").distinct(), "group"
    )
    pair_lookup = pairs.withColumns(exprs(exp_group="explode(array(group_a, group_b))"))
    count_columns = aliased_columns(
        a="if(exp_group = group_a, count, 0)", b="if(exp_group = group_b, count, 0)"
    )
    pair_counts = join_lookup(counts, pair_lookup, ["exp_group"]).select(
        *pair_keys, "value", *count_columns
    )

    scaled_gap = "abs(CAST(a_upto AS decimal(18)) * b_total - CAST(b_upto AS decimal(18)) * a_total)"
    cumulative_counts = with_running_totals(
        pair_counts, "value", ["a", "b"], pair_keys
    ).groupBy(*pair_keys)
    max_gaps = cumulative_counts.agg(
        *sum_columns("a", "b"),
        *aliased_columns(widest=f"max(struct({scaled_gap} AS gap, -value, value))"),
    )
    distance = "double(widest.gap) / a / b"
    return max_gaps.selectExpr(
        *pair_keys,
        "a AS n_a",
        "b AS n_b",
        f"{distance} AS distance",
        f"widest.value AS at_{value_column}",
        f"{distance} > {_KS_CRITICAL_VALUE} * sqrt(1 / a + 1 / b) AS differs",
    )


def mann_whitney_test(
    values: DataFrame, value_column: str, groups: Sequence[object]
) -> DataFrame:
    """Run the outlier-robust Mann-Whitney U test on two groups, using the tie-corrected normal approximation.

    ``superiority`` is the probability that a random user in ``a`` has a higher value than one in ``b``, with ties
    counted as half.
    """
    count_aggs = {
        suffix: f"count_if(exp_group = {literal(group)})"
        for suffix, group in map_suffixes_to_groups(groups).items()
    }
    value_counts = checkpoint(
        values.filter(f"{value_column} IS NOT NULL")
        .groupBy(value_column)
        .agg(*aliased_columns(**count_aggs))
    )
    test_aggs = aliased_columns(
        n_a="coalesce(sum(a), 0)",
        n_b="coalesce(sum(b), 0)",
        superiority=ratio("sum(a * (b_upto - b / 2))", "double(sum(a)) * sum(b)"),
        untied=f"1 - sum(pow({ratio('a + b', 'a_total + b_total')}, 3))",
    )
    variance = ratio("untied * pow(n_a + n_b, 2)", "12D * n_a * n_b * (n_a + n_b - 1)")
    totals = with_running_totals(value_counts, value_column, ["a", "b"]).agg(*test_aggs)
    z_scores = totals.select(
        "n_a",
        "n_b",
        "superiority",
        *aliased_columns(z=ratio("superiority - 0.5", f"sqrt({variance})")),
    )
    return z_scores.withColumns(exprs(p_value=chi_square_p_value("z * z", "1")))
