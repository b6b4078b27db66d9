"""Tests for interaction effects between concurrent experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.distributions import student_t_two_sided_p_value
from liftlab.functions.expressions import (
    exprs,
    aliased_columns,
    over_clause,
    struct,
    sum_columns,
)
from liftlab.operators.experiments.exposure import compute_member_daily_counts
from liftlab.operators.experiments.register import get_enrolments
from liftlab.operators.experiments.welch import moment_aggs
from liftlab.operators.metrics.users import with_ctr
from liftlab.operators.pairs import explode_pairs

# The cells of the 2x2 design formed by two experiments, each coded by the initials of its two arms.
_CELL_CODES = {
    "both_control": "cc",
    "a_test_only": "tc",
    "b_test_only": "ct",
    "both_test": "tt",
}
_INTERACTION_EFFECT = (
    "mean_both_test + mean_both_control - mean_a_test_only - mean_b_test_only"
)
_EXPERIMENT_PAIR_KEY = ("experiment_a", "experiment_b")


def compute_shared_user_metrics(
    events: DataFrame, experiments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the ``cell`` and the actions attributed to both experiments, per experiment pair and shared user.

    Users assigned to both arms of an experiment are excluded from it. Each experiment counts a user's actions from its
    own assignment time to the end of the day, so the daily overlap is the smaller of the two counts. Pairs are built
    per user, so their number is bounded by the registered experiments, and they are aggregated without a shuffle.
    """
    arm_count = exprs(arms=f"count(*) {over_clause(['user_id', 'experiment_id'])}")
    members = (
        get_enrolments(experiments, assignments)
        .repartition("user_id")
        .withColumns(arm_count)
        .filter("arms = 1")
    )
    member_days = compute_member_daily_counts(events, experiments, members).groupBy(
        "user_id", "day", "experiment_id", "arm"
    )
    member_days = member_days.agg(*sum_columns("likes", "views")).repartition("user_id")

    counts_struct = struct("experiment_id", "likes", "views", arm="left(arm, 1)")
    user_days = member_days.groupBy("user_id", "day").agg(
        *aliased_columns(counted=f"sort_array(collect_list({counts_struct}))")
    )
    pair_columns = aliased_columns(
        experiment_a="a.experiment_id",
        experiment_b="b.experiment_id",
        cell="a.arm || b.arm",
    )
    overlap_aggs = aliased_columns(
        likes="sum(least(a.likes, b.likes))", views="sum(least(a.views, b.views))"
    )
    return with_ctr(
        explode_pairs(user_days, "counted")
        .groupBy("user_id", *pair_columns)
        .agg(*overlap_aggs)
    )


def run_interaction_tests(users: DataFrame) -> DataFrame:
    """Return cell sizes and Welch's t-test of the difference in differences for each experiment pair.

    ``users`` comes from :func:`compute_shared_user_metrics`. ``p_adjusted`` applies the Bonferroni correction across
    all testable pairs.
    """
    squared_errors = {cell: f"try_divide(var_{cell}, n_{cell})" for cell in _CELL_CODES}
    effect_variance = " + ".join(squared_errors.values())
    dof_denominator = " + ".join(
        f"try_divide(pow({squared_error}, 2), n_{cell} - 1)"
        for cell, squared_error in squared_errors.items()
    )
    result_columns = aliased_columns(
        **{cell: f"n_{cell}" for cell in _CELL_CODES},
        interaction=_INTERACTION_EFFECT,
        t=f"try_divide({_INTERACTION_EFFECT}, sqrt({effect_variance}))",
        df=f"try_divide(pow({effect_variance}, 2), {dof_denominator})",
    )
    return (
        users.filter("views > 0")
        .groupBy(*_EXPERIMENT_PAIR_KEY)
        .agg(*aliased_columns(**moment_aggs("ctr", "cell", _CELL_CODES)))
        .select(*_EXPERIMENT_PAIR_KEY, *result_columns)
        .withColumns(exprs(p_value=student_t_two_sided_p_value("t", "df")))
        .withColumns(
            exprs(
                p_adjusted=f"if(p_value IS NULL, NULL, least(p_value * count(p_value) {over_clause()}, 1))"
            )
        )
    )
