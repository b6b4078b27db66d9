"""Comparisons between the test and control arms of each registered experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.actions import CTR
from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    over_clause,
    sum_columns,
)
from liftlab.functions.moments import (
    merged_moments,
    partial_moments,
    sample_variance,
    has_variation,
)
from liftlab.functions.ratios import percent_change, percentage, ratio
from liftlab.operators.experiments.exposure import MEMBER_COLUMNS
from liftlab.operators.experiments.register import ARMS
from liftlab.operators.experiments.resampling import (
    ResamplingConfig,
    aa_tests,
    summarise_aa_tests,
)
from liftlab.operators.experiments.welch import (
    TEST_COLUMNS,
    moment_aggs,
    with_welch_test,
)
from liftlab.operators.metrics.series import unpivot_metrics
from liftlab.operators.metrics.users import USER_METRICS, with_ctr
from liftlab.operators.skew import join_lookup
from liftlab.scratch import checkpoint

_ARM_BY_SUFFIX = {arm: arm for arm in ARMS}
_ARM_STAT_COLUMNS = ("n_control", "n_test", "mean_control", "mean_test")

# Differences between derived values below this fraction of their inputs are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12

# Minimum detectable effect, in standard errors, for a two-sided test at 5% significance and 80% power.
_MDE_MULTIPLIER = 2.801585


def _moment_aggs_with_tolerance(magnitude: str) -> dict[str, str]:
    """Return per-arm moment aggregates of ``value``, zeroing variances that are rounding error at ``magnitude``."""
    moments = moment_aggs("value", "arm", _ARM_BY_SUFFIX)
    for name in (f"var_{arm}" for arm in ARMS):
        moments[name] = (
            f"if(sqrt({moments[name]}) < {_ROUNDING_TOLERANCE} * {magnitude}, 0, {moments[name]})"
        )
    return moments


def run_aa_checks(
    users: DataFrame,
    experiments: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Run an A/A check on user-level CTR for every experiment, including those with no members."""
    values = users.unionByName(
        experiments.select("experiment_id"), allowMissingColumns=True
    )
    tests = aa_tests(
        values.withColumnRenamed("arm", "exp_group"),
        "ctr",
        config,
        ARMS,
        ["experiment_id"],
    )
    return summarise_aa_tests(tests, config).selectExpr(
        "experiment_id",
        "n_a AS n_control",
        "n_b AS n_test",
        "sample_size",
        "significant_pct",
        "split_ok",
    )


def build_scorecard(
    users: DataFrame, experiments: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Compare test with control on likes, views and CTR for every experiment, including those with no members."""
    padded_users = users.unionByName(
        experiments.select("experiment_id"), allowMissingColumns=True
    )
    values = unpivot_metrics(padded_users, USER_METRICS, ["experiment_id", "arm"])
    moments = values.groupBy("experiment_id", "metric").agg(
        *aliased_columns(**moment_aggs("value", "arm", _ARM_BY_SUFFIX))
    )
    return with_welch_test(moments, "test", "control").select(
        "experiment_id",
        "metric",
        *_ARM_STAT_COLUMNS,
        *aliased_columns(lift_pct=percent_change("mean_control", "mean_test")),
        *TEST_COLUMNS,
        *aliased_columns(significant=f"coalesce(p_value <= {literal(alpha)}, false)"),
    )


def run_pooled_ctr_tests(users: DataFrame) -> DataFrame:
    """Compare pooled CTR (total likes / total views) between arms by the delta method, per experiment with activity.

    Each user with a like or a view gets a linearised value whose mean over the arm is the pooled CTR and whose variance
    gives its standard error (Deng, Knoblich and Lu, 2018). Welch's t-test then applies, with users as the independent
    units. Likes from users with missing views still count; an arm with no views has only null values.
    """
    arm_keys = ["experiment_id", "arm"]
    active_users = checkpoint(
        users.filter("likes > 0 OR views > 0").select(*arm_keys, "likes", "views")
    )
    pooled_aggs = aliased_columns(
        rate=ratio("sum(likes)", "sum(views)"), usual_views="nullif(avg(views), 0)"
    )
    arm_stats = active_users.groupBy(*arm_keys).agg(*pooled_aggs)
    linearised = join_lookup(active_users, arm_stats, arm_keys).select(
        *arm_keys, *aliased_columns(value="rate + (likes - rate * views) / usual_views")
    )
    moments = linearised.groupBy("experiment_id").agg(
        *aliased_columns(**_moment_aggs_with_tolerance("avg(value)"))
    )
    ctr_columns = aliased_columns(ctr_control="mean_control", ctr_test="mean_test")
    tests = with_welch_test(moments, "test", "control")
    return tests.select(
        "experiment_id", "n_control", "n_test", *ctr_columns, *TEST_COLUMNS
    )


def compute_daily_progress(member_days: DataFrame) -> DataFrame:
    """Return each experiment's cumulative CTR test as of the end of every day on which it had a view.

    A user's cumulative CTR is valid from one active day until the next. Users with the same validity interval are
    pre-aggregated before intervals are exploded into days, which avoids forward-filling rows for inactive users.
    """
    member_window = over_clause(MEMBER_COLUMNS, "day")
    active_days = member_days.groupBy(*MEMBER_COLUMNS, "day").agg(
        *sum_columns("likes", "views")
    )
    running_totals = active_days.selectExpr(
        "experiment_id",
        "arm",
        "day AS since",
        f"lead(day) {member_window} AS until",
        "views > 0 AS viewed",
        f"sum(likes) {member_window} AS likes",
        f"sum(views) {member_window} AS views",
    )
    by_interval = running_totals.filter("views > 0").groupBy(
        "experiment_id", "arm", "since", "until"
    )
    daily_partials = (
        by_interval.agg(
            *aliased_columns(viewed="bool_or(viewed)", **partial_moments(CTR))
        )
        .withColumns(
            exprs(
                reported=f"collect_set(if(viewed, since, NULL)) {over_clause(['experiment_id'])}"
            )
        )
        .withColumns(exprs(day="explode(reported)"))
        .filter("day >= since AND coalesce(day < until, true)")
    )
    merge_aggs = aliased_columns(
        **merged_moments("arm", "control"), **merged_moments("arm", "test")
    )
    tests = with_welch_test(
        daily_partials.groupBy("experiment_id", "day").agg(*merge_aggs),
        "test",
        "control",
    )
    return tests.select("experiment_id", "day", *_ARM_STAT_COLUMNS, *TEST_COLUMNS)


def run_sequential_tests(
    progress: DataFrame, alpha: float = 0.05, effect_sd: float = 0.1
) -> DataFrame:
    """Compute an always-valid p-value, safe under repeated peeking, for each day of :func:`compute_daily_progress`.

    ``log_ratio`` is the log likelihood ratio of a Gaussian standardised effect with standard deviation ``effect_sd``
    against no effect. Under the null hypothesis, the probability that the likelihood ratio ever exceeds ``1 / alpha``
    is at most ``alpha`` (Johari et al., 2017).
    """
    scaled_prior_variance = ratio(
        f"{literal(effect_sd**2)} * n_control * n_test", "n_control + n_test"
    )
    log_ratio = f"(df + 1) / 2 * ln((df + t * t) / (df + t * t / (1 + {scaled_prior_variance}))) - ln(1 + {scaled_prior_variance}) / 2"
    running_min_p = (
        f"least(exp(-max(log_ratio) {over_clause(['experiment_id'], 'day')}), 1)"
    )
    effect = aliased_columns(effect="mean_test - mean_control")
    tests = progress.select(
        "experiment_id", "day", "n_control", "n_test", *effect, "t", "df"
    )
    return (
        tests.withColumns(exprs(log_ratio=log_ratio))
        .withColumns(exprs(sequential_p=running_min_p))
        .withColumns(exprs(can_stop=f"sequential_p <= {literal(alpha)}"))
    )


def compute_minimum_detectable_effects(
    pre_period_metrics: DataFrame, members: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Return the minimum detectable effect under the planned split, per experiment and user metric.

    Variance is estimated from ``pre_period_metrics``. Inactive members have zero likes and views, and users in both
    arms count once. Experiments with no members are included.
    """
    by_user = pre_period_metrics.unionByName(
        members.select(*MEMBER_COLUMNS), allowMissingColumns=True
    ).groupBy("experiment_id", "user_id")
    users = with_ctr(
        by_user.agg(
            *aliased_columns(
                likes="coalesce(max(likes), 0)", views="coalesce(max(views), 0)"
            )
        )
    )
    padded_users = users.unionByName(
        experiments.select("experiment_id", "test_share"), allowMissingColumns=True
    )
    baseline_aggs = aliased_columns(
        users="count(value)",
        baseline_mean="avg(value)",
        baseline_sd=f"sqrt({sample_variance('value')})",
        share="max(test_share) FILTER (WHERE test_share > 0 AND test_share < 1)",
    )
    mde = ratio(
        f"{literal(_MDE_MULTIPLIER)} * nullif(baseline_sd, 0)",
        "sqrt(users * share * (1 - share))",
    )
    return (
        unpivot_metrics(padded_users, USER_METRICS, ["experiment_id", "test_share"])
        .groupBy("experiment_id", "metric")
        .agg(*baseline_aggs)
        .withColumns(exprs(detectable_effect=mde))
        .withColumns(
            exprs(detectable_lift_pct=percentage("detectable_effect", "baseline_mean"))
        )
        .drop("share")
    )


def run_cuped_tests(users: DataFrame) -> DataFrame:
    """Compare ``y`` between arms after CUPED adjustment for the pre-period covariate ``x`` (Deng et al., 2013).

    Adjusted values are computed per user in a second pass. Deriving their variance from the moments of ``x`` and ``y``
    would cause catastrophic cancellation when one account is an extreme outlier.
    """
    users = checkpoint(users.select("experiment_id", "arm", "x", "y"))
    slopes = users.groupBy("experiment_id").agg(
        *aliased_columns(theta=f"if({has_variation('x')}, regr_slope(y, x), 0)")
    )
    adjusted = join_lookup(users, slopes, ["experiment_id"]).withColumns(
        exprs(value="y - theta * x")
    )

    summary_aggs = aliased_columns(
        theta="min(theta)",
        raw_effect="avg(if(arm = 'test', y, NULL)) - avg(if(arm = 'control', y, NULL))",
        variance_ratio=ratio(sample_variance("value"), sample_variance("y")),
        **_moment_aggs_with_tolerance("avg(y)"),
    )
    summaries = (
        adjusted.groupBy("experiment_id")
        .agg(*summary_aggs)
        .filter("n_control > 1 AND n_test > 1")
    )
    return with_welch_test(summaries, "test", "control").selectExpr(
        "experiment_id",
        "n_control",
        "n_test",
        "theta",
        "raw_effect",
        "mean_test - mean_control AS effect",
        *TEST_COLUMNS,
        "variance_ratio",
    )
