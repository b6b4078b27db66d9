"""Welch's t-test (1947) for comparing two means without assuming equal variances."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from liftlab.functions.distributions import student_t_two_sided_p_value
from liftlab.functions.expressions import exprs, literal, aliased_columns, over_clause
from liftlab.functions.moments import sample_moments
from liftlab.operators.pairs import pair_rows_by_label

TEST_COLUMNS = ("t", "df", "p_value")


def map_suffixes_to_groups(groups: Sequence[object]) -> dict[str, object]:
    """Map the column suffixes ``a`` and ``b`` to the two groups being compared."""
    if len(groups) != 2 or groups[0] == groups[1]:
        raise ValueError(f"a comparison takes two different groups, not {groups}")
    return dict(zip("ab", groups))


def moment_aggs(
    value_col: str, group_col: str, sides: Mapping[str, object]
) -> dict[str, str]:
    """Return SQL aggregates for each side's group, ordered as ``n_<side>``, then ``mean_<side>``, then ``var_<side>``."""
    value_exprs = {
        side: f"if({group_col} = {literal(label)}, {value_col}, NULL)"
        for side, label in sides.items()
    }
    return {
        f"{name}_{side}": sample_moments(value_exprs[side])[name]
        for name in ("n", "mean", "var")
        for side in sides
    }


def with_welch_test(
    moments: DataFrame, first: str = "a", second: str = "b"
) -> DataFrame:
    """Add ``t`` (first minus second), ``df`` and the two-sided ``p_value`` to rows with both sides' moments.

    All three are null if either side has fewer than two values or both sides are constant.
    """
    squared_errors = {
        side: f"try_divide(var_{side}, n_{side})" for side in (first, second)
    }
    diff_variance = " + ".join(squared_errors.values())
    dof_denominator = " + ".join(
        f"try_divide(pow({term}, 2), n_{side} - 1)"
        for side, term in squared_errors.items()
    )
    stat_cols = exprs(
        t=f"try_divide(mean_{first} - mean_{second}, sqrt({diff_variance}))",
        df=f"try_divide(pow({diff_variance}, 2), {dof_denominator})",
    )
    return moments.withColumns(stat_cols).withColumns(
        exprs(p_value=student_t_two_sided_p_value("t", "df"))
    )


def welch_test(
    df: DataFrame, value_col: str, groups: Sequence[object], by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on two full groups, also returning their sizes, means and variances. Nulls are ignored."""
    return with_welch_test(
        df.groupBy(*by).agg(
            *aliased_columns(
                **moment_aggs(value_col, "exp_group", map_suffixes_to_groups(groups))
            )
        )
    )


def compute_pairwise_moments(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return sizes, means and variances for each pair of groups with non-null values, where ``group_a < group_b``."""
    grouped = df.filter(f"{value_col} IS NOT NULL").groupBy(
        *by, *aliased_columns(group="exp_group")
    )
    return pair_rows_by_label(
        grouped.agg(*aliased_columns(**sample_moments(value_col))), "group", by
    )


def run_pairwise_tests(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on every pair of groups. ``p_adjusted`` is the Bonferroni-corrected p-value within each key."""
    tests = with_welch_test(compute_pairwise_moments(df, value_col, by)).drop(
        "var_a", "var_b"
    )
    bonferroni_expr = f"if(p_value IS NULL, NULL, least(p_value * count(p_value) {over_clause(by)}, 1))"
    return tests.withColumns(exprs(p_adjusted=bonferroni_expr))
