"""Experiment analysis jobs. Each job processes all registered experiments in one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators.experiments import (
    exposure,
    heterogeneity,
    interactions,
    outcomes,
    readout,
    register,
)
from liftlab.operators.experiments.resampling import ResamplingConfig
from liftlab.plans.output import resolve_output_folder
from liftlab.scratch import checkpoint
from liftlab.sources.feed import read_events, read_table
from liftlab.sources.tables import publish


def _read_experiment_tables(
    spark: SparkSession, data: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data, "experiments"), read_table(
        spark, data, "assignments"
    )


def experiment_readout(
    spark: SparkSession,
    data: str,
    design: ResamplingConfig = ResamplingConfig(),
    days: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Evaluate each experiment on click-through rate, declaring no winner if its randomization checks fail.

    Write the ``balance``, ``aa_checks``, ``scorecard``, ``detectable_lifts``, ``sequential_tests`` and ``verdicts``
    tables, and return ``verdicts``.
    """
    tables = readout.build_readout(
        read_events(spark, data), *_read_experiment_tables(spark, data), design, days
    )
    return publish(resolve_output_folder(spark, output, "experiment_readout"), tables)[
        "verdicts"
    ]


def experiment_balance(
    spark: SparkSession, data: str, alpha: float = 0.05
) -> DataFrame:
    """Check each experiment for sample ratio mismatch between its arm sizes and planned allocation."""
    return register.check_sample_ratio_mismatch(
        *_read_experiment_tables(spark, data), alpha
    )


def experiment_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Check that arm assignments are independent for users enrolled in two experiments."""
    return register.compute_arm_overlap(*_read_experiment_tables(spark, data))


def experiment_aa_checks(
    spark: SparkSession,
    data: str,
    design: ResamplingConfig = ResamplingConfig(),
    days: int = 7,
) -> DataFrame:
    """Run an A/A check on each experiment's pre-period, when its arms still received the same treatment."""
    experiments, assignments = _read_experiment_tables(spark, data)
    enrolments = register.get_enrolments(experiments, assignments)
    pre_period_metrics = exposure.compute_pre_period_metrics(
        read_events(spark, data), experiments, enrolments, days
    )
    return outcomes.run_aa_checks(pre_period_metrics, experiments, design)


def experiment_detectable_lift(
    spark: SparkSession, data: str, days: int = 7
) -> DataFrame:
    """Estimate each experiment's minimum detectable effect from its pre-period, at 5% significance and 80% power."""
    experiments, assignments = _read_experiment_tables(spark, data)
    enrolments = checkpoint(register.get_enrolments(experiments, assignments))
    pre_period_metrics = exposure.compute_pre_period_metrics(
        read_events(spark, data), experiments, enrolments, days
    )
    return outcomes.compute_minimum_detectable_effects(
        pre_period_metrics, enrolments, experiments
    )


def experiment_user_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute likes, views and click-through rate per experiment and user, from the user's assignment onwards."""
    return exposure.compute_user_metrics(
        read_events(spark, data), *_read_experiment_tables(spark, data)
    )


def experiment_scorecard(
    spark: SparkSession, data: str, alpha: float = 0.05
) -> DataFrame:
    """Compare the test and control arms on likes, views and click-through rate."""
    experiments, assignments = _read_experiment_tables(spark, data)
    user_metrics = exposure.compute_user_metrics(
        read_events(spark, data), experiments, assignments
    )
    return outcomes.build_scorecard(user_metrics, experiments, alpha)


def experiment_pooled_ctr(spark: SparkSession, data: str) -> DataFrame:
    """Test each experiment on pooled CTR (total likes / total views, as in the daily table) instead of mean user CTR."""
    return outcomes.run_pooled_ctr_tests(experiment_user_metrics(spark, data))


def experiment_segment_effects(
    spark: SparkSession,
    data: str,
    attributes: Sequence[str] = ("platform", "channel"),
    alpha: float = 0.05,
) -> DataFrame:
    """Test each experiment's click-through rate per segment to detect regressions masked by an overall lift."""
    profiles = read_table(spark, data, "feed_users")
    return heterogeneity.compute_segment_effects(
        experiment_user_metrics(spark, data), profiles, attributes, alpha
    )


def experiment_novelty_check(
    spark: SparkSession, data: str, early_days: int = 3, alpha: float = 0.05
) -> DataFrame:
    """Check for novelty effects by comparing each experiment's effect in its users' first days with the later effect."""
    experiments, assignments = _read_experiment_tables(spark, data)
    daily_counts = exposure.compute_member_daily_counts(
        read_events(spark, data),
        experiments,
        register.get_enrolments(experiments, assignments),
    )
    return heterogeneity.check_novelty_effects(daily_counts, early_days, alpha)


def experiment_interactions(spark: SparkSession, data: str) -> DataFrame:
    """Test whether one experiment's effect on the click-through rate depends on the user's arm in another."""
    shared_user_metrics = interactions.compute_shared_user_metrics(
        read_events(spark, data), *_read_experiment_tables(spark, data)
    )
    return interactions.run_interaction_tests(shared_user_metrics)


def experiment_daily_progress(spark: SparkSession, data: str) -> DataFrame:
    """Compute each experiment's cumulative click-through rate test results as of the end of each day."""
    experiments, assignments = _read_experiment_tables(spark, data)
    enrolments = register.get_enrolments(experiments, assignments)
    return outcomes.compute_daily_progress(
        exposure.compute_member_daily_counts(
            read_events(spark, data), experiments, enrolments
        )
    )


def experiment_sequential_test(
    spark: SparkSession, data: str, alpha: float = 0.05
) -> DataFrame:
    """Compute sequential p-values that remain valid under daily peeking, so that an experiment can stop early."""
    return outcomes.run_sequential_tests(experiment_daily_progress(spark, data), alpha)


def pre_period_adjusted_test(
    spark: SparkSession, data: str, days: int = 7
) -> DataFrame:
    """Test each experiment on views with CUPED variance reduction, using pre-period views as the covariate."""
    pre_post_views = exposure.compute_pre_post_views(
        read_events(spark, data), *_read_experiment_tables(spark, data), days
    )
    return outcomes.run_cuped_tests(pre_post_views)
