"""Heterogeneous treatment effects on click-through rate, across segments and over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    explode_rows,
    over_clause,
)
from liftlab.functions.ratios import percent_change, ratio
from liftlab.operators.experiments.exposure import MEMBER_COLUMNS
from liftlab.operators.experiments.register import ARMS
from liftlab.operators.experiments.welch import (
    TEST_COLUMNS,
    moment_aggs,
    with_welch_test,
)
from liftlab.operators.metrics.users import with_profile

_ARM_BY_SUFFIX = dict(zip(ARMS, ARMS))


def with_holm_correction(tests: DataFrame, family_keys: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted`` using Holm's step-down method (1979) within each family. Null p-values are not counted."""
    remaining_tests = f"count(p_value) {over_clause(family_keys, 'p_value DESC')}"
    capped_running_max = (
        f"least(max(p_adjusted) {over_clause(family_keys, 'p_value')}, 1)"
    )
    scaled = tests.withColumns(exprs(p_adjusted=f"p_value * {remaining_tests}"))
    return scaled.withColumns(
        exprs(p_adjusted=f"if(p_value IS NULL, NULL, {capped_running_max})")
    )


def compute_segment_effects(
    users: DataFrame,
    profiles: DataFrame,
    attributes: Sequence[str],
    alpha: float = 0.05,
) -> DataFrame:
    """Compare ``ctr`` between arms within each attribute value that has at least one member with views.

    All segments of an experiment form one test family, so the family-wise error rate is at most ``alpha``.
    """
    segments = explode_rows(
        {"attribute": literal(name), "segment": name} for name in attributes
    )
    users_with_ctr = with_profile(users.filter("ctr IS NOT NULL"), profiles, attributes)
    by_segment = users_with_ctr.select("experiment_id", "arm", "ctr", segments).groupBy(
        "experiment_id", "attribute", "segment"
    )
    moments = by_segment.agg(
        *aliased_columns(**moment_aggs("ctr", "arm", _ARM_BY_SUFFIX))
    )
    lifts = moments.withColumns(
        exprs(lift_pct=percent_change("mean_control", "mean_test"))
    )
    tests = with_welch_test(lifts, "test", "control").drop("var_control", "var_test")
    significance_flag = exprs(
        significant=f"coalesce(p_adjusted <= {literal(alpha)}, false)"
    )
    return with_holm_correction(tests, ["experiment_id"]).withColumns(significance_flag)


def check_novelty_effects(
    member_days: DataFrame, early_days: int, alpha: float = 0.05
) -> DataFrame:
    """Test whether the effect in each member's first ``early_days`` in an experiment differs from the later effect.

    The test uses the within-user change in CTR of members with views in both phases, so a shift in audience is not
    mistaken for a change in effect. Experiments with no such members are omitted. ``fades`` is true if the effect
    changes significantly in the opposite direction to the early effect.
    """
    if early_days < 1:
        raise ValueError("early_days must be positive")
    is_early = f"day < date_add(greatest(date(assigned_at), first_day), {early_days})"
    ctr_aggs = {
        phase: ratio(
            f"sum(likes) FILTER (WHERE {condition})",
            f"sum(views) FILTER (WHERE {condition})",
        )
        for phase, condition in {"early": is_early, "late": f"NOT {is_early}"}.items()
    }
    effect_aggs = {
        f"{phase}_effect": f"avg({phase}) FILTER (WHERE arm = 'test') - avg({phase}) FILTER (WHERE arm = 'control')"
        for phase in ctr_aggs
    }
    users = (
        member_days.groupBy(*MEMBER_COLUMNS)
        .agg(*aliased_columns(**ctr_aggs))
        .filter("early IS NOT NULL AND late IS NOT NULL")
    )
    # Rounding keeps equal changes, such as 1/3 to 2/3 and 2/3 to 1, from differing by floating-point error.
    change_aggs = moment_aggs("round(late - early, 12)", "arm", _ARM_BY_SUFFIX)
    tests = with_welch_test(
        users.groupBy("experiment_id").agg(
            *aliased_columns(**effect_aggs, **change_aggs)
        ),
        "test",
        "control",
    )
    fades_flag = aliased_columns(
        fades=f"coalesce(p_value <= {literal(alpha)} AND t * early_effect < 0, false)"
    )
    return tests.select(
        "experiment_id", "n_control", "n_test", *effect_aggs, *TEST_COLUMNS, *fades_flag
    )
