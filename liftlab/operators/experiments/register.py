"""Enrolments and assignment checks for registered two-arm experiments, which may run concurrently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.distributions import chi_square_p_value
from liftlab.functions.expressions import exprs, is_in, literal, aliased_columns
from liftlab.functions.ratios import percentage
from liftlab.operators.pairs import explode_pairs
from liftlab.operators.skew import join_lookup

ARMS = ("control", "test")


def get_enrolments(experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per registered experiment, arm and user, with the earliest ``assigned_at`` and experiment dates."""
    grouped = assignments.filter(is_in("arm", ARMS)).groupBy(
        "experiment_id", "arm", "user_id"
    )
    experiment_dates = experiments.select("experiment_id", "first_day", "last_day")
    return join_lookup(
        grouped.agg(*aliased_columns(assigned_at="min(assigned_at)")),
        experiment_dates,
        ["experiment_id"],
    )


def _get_user_arm_flags(assignments: DataFrame) -> DataFrame:
    """Return one row per experiment and user, with ``in_control`` and ``in_test`` flags."""
    flags = {f"in_{arm}": f"bool_or(arm = {literal(arm)})" for arm in ARMS}
    return (
        assignments.filter(is_in("arm", ARMS))
        .groupBy("experiment_id", "user_id")
        .agg(*aliased_columns(**flags))
    )


def check_sample_ratio_mismatch(
    experiments: DataFrame, assignments: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Test each experiment's arm sizes against its planned ``test_share`` and flag a sample ratio ``mismatch``."""
    count_conditions = {
        "control_users": "in_control",
        "test_users": "in_test",
        "both_users": "in_control AND in_test",
    }
    arm_sizes = _get_user_arm_flags(assignments).groupBy("experiment_id")
    arm_sizes = arm_sizes.agg(
        *aliased_columns(
            **{
                name: f"count_if({condition})"
                for name, condition in count_conditions.items()
            }
        )
    )

    total_users = "(control_users + test_users)"
    share = "if(test_share > 0 AND test_share < 1, test_share, NULL)"
    stat_cols = aliased_columns(
        **{name: f"coalesce({name}, 0)" for name in count_conditions},
        test_pct=percentage("test_users", total_users),
        chi2=f"try_divide(pow(test_users - {total_users} * {share}, 2), {total_users} * {share} * (1 - {share}))",
    )
    return (
        experiments.join(arm_sizes, "experiment_id", "left")
        .select("experiment_id", *stat_cols)
        .withColumns(exprs(p_value=chi_square_p_value("chi2", "1")))
        .withColumns(exprs(mismatch=f"p_value <= {literal(alpha)}"))
    )


def compute_arm_overlap(experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the 2x2 contingency table of arms and Pearson's chi-square test for each experiment pair sharing users.

    To avoid a self-join on users, each user is reduced to a pattern: an array of their experiments and arms, bounded
    by the number of registered experiments. Users are counted per pattern, and only distinct patterns are exploded.
    """
    registered = join_lookup(
        assignments, experiments.select("experiment_id"), ["experiment_id"], "semi"
    )
    users = (
        _get_user_arm_flags(registered)
        .filter("in_control != in_test")
        .groupBy("user_id")
    )
    users = users.agg(
        *aliased_columns(
            pattern="sort_array(collect_list(struct(experiment_id, in_test)))"
        )
    )
    pattern_counts = users.filter("size(pattern) > 1").groupBy("pattern").count()

    cells = {
        "both_control": "NOT a.in_test AND NOT b.in_test",
        "a_test_only": "a.in_test AND NOT b.in_test",
        "b_test_only": "NOT a.in_test AND b.in_test",
        "both_test": "a.in_test AND b.in_test",
    }
    pair_keys = aliased_columns(
        experiment_a="a.experiment_id", experiment_b="b.experiment_id"
    )
    cell_aggs = aliased_columns(
        **{cell: f"sum(if({condition}, count, 0))" for cell, condition in cells.items()}
    )
    contingency = (
        explode_pairs(pattern_counts, "pattern").groupBy(*pair_keys).agg(*cell_aggs)
    )

    w, x, y, z = (f"double({cell})" for cell in cells)
    margins = f"({w} + {x}) * ({y} + {z}) * ({w} + {y}) * ({x} + {z})"
    chi2 = f"try_divide(({w} + {x} + {y} + {z}) * pow({w} * {z} - {x} * {y}, 2), {margins})"
    return contingency.withColumns(exprs(chi2=chi2)).withColumns(
        exprs(p_value=chi_square_p_value("chi2", "1"))
    )
