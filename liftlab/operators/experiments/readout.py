"""Experiment readouts: validate each experiment's split and test for a change in click-through rate."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from liftlab.concurrency import run_concurrently
from liftlab.functions.expressions import aliased_columns
from liftlab.operators.experiments import exposure, outcomes, register
from liftlab.operators.experiments.resampling import ResamplingConfig
from liftlab.scratch import checkpoint

_VERDICT_EXPR = """CASE
    WHEN mismatch OR NOT split_ok THEN 'suspect_split'
    WHEN least(n_control, n_test) < 2 THEN 'no_data'
    WHEN stop_day IS NULL THEN 'undecided'
    WHEN stop_effect > 0 THEN 'better'
    ELSE 'worse' END"""


def compute_verdicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one verdict per experiment from the :func:`build_readout` tables. Null checks do not count as failures."""
    stopping_stats = (
        tables["sequential_tests"]
        .groupBy("experiment_id")
        .agg(
            *aliased_columns(
                sequential_p="min(sequential_p)",
                stop_day="min(day) FILTER (WHERE can_stop)",
                stop_effect="min_by(effect, day) FILTER (WHERE can_stop)",
            )
        )
    )
    joined = (
        tables["balance"]
        .select("experiment_id", "mismatch")
        .join(
            tables["aa_checks"].select("experiment_id", "significant_pct", "split_ok"),
            "experiment_id",
        )
        .join(
            _select_ctr_rows(tables["scorecard"], "n_control", "n_test", "lift_pct"),
            "experiment_id",
        )
        .join(
            _select_ctr_rows(tables["detectable_lifts"], "detectable_lift_pct"),
            "experiment_id",
        )
        .join(stopping_stats, "experiment_id", "left")
    )
    return joined.select("*", *aliased_columns(verdict=_VERDICT_EXPR)).drop(
        "stop_effect"
    )


def _select_ctr_rows(df: DataFrame, *columns: str) -> DataFrame:
    return df.filter("metric = 'ctr'").select("experiment_id", *columns)


def _run_and_checkpoint(step: Callable[[], DataFrame]) -> DataFrame:
    return checkpoint(step())


def build_readout(
    events: DataFrame,
    experiments: DataFrame,
    assignments: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    pre_days: int = 7,
) -> dict[str, DataFrame]:
    """Return ``verdicts`` and its five input tables, keyed by name. Pre-experiment checks look back ``pre_days`` days."""
    spark = events.sparkSession
    enrolments = checkpoint(register.get_enrolments(experiments, assignments))
    pre_metrics, daily_counts = run_concurrently(
        spark,
        lambda: checkpoint(
            exposure.compute_pre_period_metrics(
                events, experiments, enrolments, pre_days
            )
        ),
        lambda: checkpoint(
            exposure.compute_member_daily_counts(events, experiments, enrolments)
        ),
    )
    steps = {
        "balance": lambda: register.check_sample_ratio_mismatch(
            experiments, enrolments, config.alpha
        ),
        "aa_checks": lambda: outcomes.run_aa_checks(pre_metrics, experiments, config),
        "scorecard": lambda: outcomes.build_scorecard(
            exposure.compute_member_totals(enrolments, daily_counts),
            experiments,
            config.alpha,
        ),
        "detectable_lifts": lambda: outcomes.compute_minimum_detectable_effects(
            pre_metrics, enrolments, experiments
        ),
        "sequential_tests": lambda: outcomes.run_sequential_tests(
            outcomes.compute_daily_progress(daily_counts), config.alpha
        ),
    }
    tables = dict(
        zip(
            steps,
            run_concurrently(
                spark, *(partial(_run_and_checkpoint, step) for step in steps.values())
            ),
        )
    )
    return {**tables, "verdicts": compute_verdicts(tables)}
