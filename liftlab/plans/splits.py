"""Jobs that check whether the split of users into the existing experiment groups is unbiased."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftlab.functions.expressions import add_placeholder_rows
from liftlab.operators.experiments import (
    balance,
    bootstrap,
    distances,
    predictability,
    resampling,
    sampling,
    split_study,
    stratified,
    welch,
)
from liftlab.operators.experiments.resampling import ResamplingConfig
from liftlab.operators.metrics import series, sketches, users
from liftlab.periods import Period
from liftlab.plans.defaults import SPLIT_WEEK, TESTED_GROUPS
from liftlab.plans.output import resolve_output_folder
from liftlab.sources.feed import read_events, read_table, compute_per_user
from liftlab.sources.tables import publish

_AA_RESULT_COLUMNS = ("sample_size", "significant_pct", "split_ok")


def aa_split_check(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
    design: ResamplingConfig = ResamplingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Run the A/A check for two groups on the raw event log, and write the result and all supporting tables.

    Writes ``user_ctr``, ``group_balance``, ``ctr_histogram``, ``aa_tests``, ``pvalue_histogram`` and
    ``verdict``. Returns ``verdict``.
    """
    tables = split_study.run_split_study(
        read_events(spark, data), period, groups, design
    )
    folder = resolve_output_folder(spark, output, "aa_split_check")
    return publish(folder, tables)["verdict"]


def user_ctr(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] | None = TESTED_GROUPS,
) -> DataFrame:
    """Compute likes, views and click-through rate per user and group."""
    return compute_per_user(
        spark, data, lambda events: users.user_ctr(events, period, groups)
    )


def group_balance(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
) -> DataFrame:
    """Compute each group's user count and its share of the total."""
    return balance.group_balance(user_ctr(spark, data, period, groups))


def segment_balance(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
) -> DataFrame:
    """Test whether two groups have the same distribution of platforms, cities and acquisition channels."""
    return balance.check_segment_balance(
        user_ctr(spark, data, period, groups),
        read_table(spark, data, "feed_users"),
        groups,
    )


def users_in_several_groups(spark: SparkSession, data: str) -> DataFrame:
    """List the users who were logged under more than one group, and how often they switched."""
    return balance.find_multi_group_users(read_events(spark, data))


def ctr_histogram(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
) -> DataFrame:
    """Compute a click-through rate histogram per group, using shared bins derived from the data."""
    return split_study.ctr_histogram(user_ctr(spark, data, period, groups))


def ctr_distribution_gap(
    spark: SparkSession, data: str, period: Period = SPLIT_WEEK
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the click-through rate distributions of each pair of groups."""
    return distances.compute_ks_distances(
        user_ctr(spark, data, period, groups=None), "ctr"
    )


def approx_ctr_quantiles(
    spark: SparkSession,
    data: str,
    percents: Sequence[int] = (5, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Compute approximate click-through rate percentiles per week and group, without sorting the users."""
    weekly_ctr = users.compute_weekly_user_ctr(read_events(spark, data))
    return sketches.approximate_percentiles(
        weekly_ctr, "ctr", ["week_start", "exp_group"], percents
    )


def sample_users_exact(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
    size: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Draw an equal-sized random sample of users with at least one view from each group, without replacement."""
    sample = sampling.sample_users(
        user_ctr(spark, data, period, groups).filter("views > 0"), groups, size, seed
    )
    return sample.select("exp_group", "position", "user_id", "ctr", "group_users")


def stratified_user_split(
    spark: SparkSession,
    data: str,
    strata: Sequence[str] = stratified.DEFAULT_STRATA,
    split_seed: int = 42,
    period: Period = SPLIT_WEEK,
    design: ResamplingConfig = ResamplingConfig(),
    output: str | None = None,
) -> DataFrame:
    """Randomly assign all users to two arms of equal size within each stratum, and validate the split.

    Writes ``user_arms`` and ``aa_check``, the A/A result for click-through rates in ``period``. Returns ``user_arms``.
    """
    profiles = read_table(spark, data, "feed_users")
    arms = stratified.split_users(
        read_events(spark, data), profiles, period, strata, split_seed
    )
    folder = resolve_output_folder(spark, output, "stratified_user_split")
    arms = publish(folder, {"user_arms": arms})["user_arms"]
    publish(folder, {"aa_check": stratified.check_split(arms, design)})
    return arms


def welch_ctr_test(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
) -> DataFrame:
    """Run Welch's t-test on the per-user click-through rates of two groups, without subsampling."""
    return welch.welch_test(user_ctr(spark, data, period, groups), "ctr", groups)


def rank_ctr_test(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
) -> DataFrame:
    """Run a Mann-Whitney U test on two groups' click-through rates, as a cross-check that is robust to outliers."""
    return distances.mann_whitney_test(
        user_ctr(spark, data, period, groups), "ctr", groups
    )


def weekly_group_tests(spark: SparkSession, data: str) -> DataFrame:
    """Run Welch's t-test for each pair of groups in each week, with a Bonferroni correction within the week."""
    return welch.run_pairwise_tests(
        users.compute_weekly_user_ctr(read_events(spark, data)),
        "ctr",
        by=["week_start"],
    )


def pooled_ctr_bootstrap(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    resamples: int = 10_000,
    alpha: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Compute a confidence interval for each group's pooled click-through rate with a user-level bootstrap."""
    return bootstrap.bootstrap_pooled_ctr_intervals(
        user_ctr(spark, data, period, groups=None), resamples, alpha, seed
    )


def group_predictability(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    base_group: int = TESTED_GROUPS[0],
) -> DataFrame:
    """Measure how well user behaviour distinguishes each group from a base group (chance level if unbiased)."""
    return predictability.compute_group_predictability(
        read_events(spark, data), period, base_group
    )


def aa_resampled_tests(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
    design: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Run repeated A/A tests on random subsamples of two groups, and return one row per test."""
    return resampling.flatten_aa_tests(
        resampling.aa_tests(
            user_ctr(spark, data, period, groups), "ctr", design, groups
        )
    )


def pvalue_histogram(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
    design: ResamplingConfig = ResamplingConfig(),
    bins: int = 20,
) -> DataFrame:
    """Compute a histogram of the A/A test p-values, which are approximately uniform for an unbiased split."""
    return split_study.pvalue_histogram(
        aa_resampled_tests(spark, data, period, groups, design), bins
    )


def significant_share_by_metric(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
    design: ResamplingConfig = ResamplingConfig(),
    alpha_pcts: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute the false positive rate of the A/A tests for each user metric and significance level."""
    metric_values = series.unpivot_metrics(
        user_ctr(spark, data, period, groups),
        users.USER_METRICS,
        ["exp_group", "user_id"],
    )
    metric_values = add_placeholder_rows(metric_values, "metric", users.USER_METRICS)
    tests = resampling.aa_tests(metric_values, "value", design, groups, by=["metric"])
    significance_rates = resampling.compute_significance_rates(tests, alpha_pcts)
    return significance_rates.select(
        "metric", "alpha_pct", "sample_size", "significant_pct"
    )


def resampled_power_curve(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
    design: ResamplingConfig = ResamplingConfig(),
    lift_pcts: Sequence[int] = (0, 5, 10, 20, 50),
) -> DataFrame:
    """Estimate the statistical power of a test on subsamples for each given lift in click-through rate."""
    samples = resampling.draw_subsamples(
        user_ctr(spark, data, period, groups), "ctr", design, groups
    )
    curve = resampling.compute_power_curve(samples, lift_pcts, design.alpha)
    return curve.select("lift_pct", "mean_a", "mean_b", "sample_size", "power_pct")


def aa_check_all_pairs(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    design: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Run the A/A check on each pair of groups to identify any biased group."""
    tests = resampling.aa_tests(
        user_ctr(spark, data, period, groups=None), "ctr", design
    )
    summary = resampling.summarise_aa_tests(tests, design)
    return summary.select(
        "group_a", "group_b", "n_a", "n_b", "mean_a", "mean_b", *_AA_RESULT_COLUMNS
    )


def aa_check_by_platform(
    spark: SparkSession,
    data: str,
    period: Period = SPLIT_WEEK,
    groups: Sequence[int] = TESTED_GROUPS,
    design: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Run the A/A check per platform to detect biases that cancel out in aggregate."""
    ctr_with_profile = users.with_profile(
        user_ctr(spark, data, period, groups), read_table(spark, data, "feed_users")
    )
    tests = resampling.aa_tests(
        ctr_with_profile.filter("views > 0"), "ctr", design, groups, ["platform"]
    )
    return resampling.summarise_aa_tests(tests, design).select(
        "platform", "n_a", "n_b", *_AA_RESULT_COLUMNS
    )
