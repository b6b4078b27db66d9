"""Tests for sampling, A/A tests and the bootstrap, checked against direct simulation and exact enumeration."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from liftlab.operators.experiments.bootstrap import bootstrap_pooled_ctr_intervals
from liftlab.operators.experiments.resampling import (
    ResamplingConfig,
    aa_tests,
    flatten_aa_tests,
    summarise_aa_tests,
)
from liftlab.operators.experiments.sampling import sample_users
from liftlab.plans import experiments, experiments_sql, splits, splits_sql
from liftlab.plans.shared_sql import EVENTS, LIKES_VIEWS_AND_CTR
from tests.brute_force import simulate_p_values, student_t_p_value
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    index_by_key,
    run_duckdb_sql,
    settings,
    make_user_metric_df,
)

SMALL_BLOCK_SETTINGS = {**LARGE_SCALE_SETTINGS, "spark.liftlab.blockRows": "3"}


def sample_size(a, b) -> int:
    return min(500, len(a) // 2, len(b) // 2)


def approx_significant_pct(a, b, alpha: float = 0.05):
    """Return the expected percentage of significant tests, within four standard errors of both simulations combined."""
    if sample_size(a, b) < 2:
        return None
    rejection_rate = np.mean(
        simulate_p_values(np.array(a), np.array(b), sample_size(a, b)) <= alpha
    )
    return approx(
        100 * rejection_rate,
        abs=400 * math.sqrt(rejection_rate * (1 - rejection_rate) * 1.5e-4) + 0.05,
    )


def assert_split_ok_consistent(row, a, b):
    assert (row.sample_size, row.significant_pct) == (
        sample_size(a, b),
        approx_significant_pct(a, b),
    )
    assert row.split_ok == (
        None if row.significant_pct is None else row.significant_pct <= 5.654
    )


def get_group_samples(
    users: pd.DataFrame, metric: str = "ctr", groups=(2, 3)
) -> list[np.ndarray]:
    return [
        users[metric][users.exp_group == group].dropna().to_numpy(float)
        for group in groups
    ]


@pytest.fixture(scope="module")
def users(data):
    query = f"FROM ({splits_sql.ALL_GROUPS_USER_CTR}) LEFT JOIN feed_users USING (user_id) ORDER BY ALL"
    return run_duckdb_sql(data, query).to_pandas()


@pytest.mark.parametrize(
    "limits", [{}, SMALL_BLOCK_SETTINGS], ids=["whole", "in blocks"]
)
def test_sampling_is_uniform_and_independent_across_groups(spark, limits):
    # The values are powers of two, so a sample's sum is a bitmask of the sampled users.
    powers = [2**user for user in range(8)]
    with settings(spark, limits):
        results = flatten_aa_tests(
            aa_tests(
                make_user_metric_df(spark, {1: powers, 2: powers}),
                "x",
                ResamplingConfig(),
                (1, 2),
            )
        ).toPandas()
    assert sorted(results.iteration) == list(range(1, 10_001))
    mask_counts = Counter((4 * results.mean_a).astype(int))
    assert all(mask.bit_count() == 4 for mask in mask_counts) and len(
        mask_counts
    ) == math.comb(8, 4)
    expected_count = len(results) / len(mask_counts)
    assert (
        35
        < sum(
            (count - expected_count) ** 2 / expected_count
            for count in mask_counts.values()
        )
        < 115
    )
    assert abs(results.mean_a.corr(results.mean_b)) < 0.04
    variances = {
        mask: np.var([power for power in powers if power & mask], ddof=1)
        for mask in mask_counts
    }
    assert np.allclose(results.var_a, (4 * results.mean_a).map(variances))


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["whole", "in blocks"]
)
def test_aa_resampled_tests(spark, data, users, limits):
    with settings(spark, limits):
        results = splits.aa_resampled_tests(spark, data).toPandas()
    size = sample_size(*get_group_samples(users))
    assert len(results) == 10_000 and set(results.sample_size) == {size}
    for means, values in zip(
        (results.mean_a, results.mean_b), get_group_samples(users)
    ):
        variance = values.var(ddof=1) * (1 / size - 1 / len(values))
        assert means.mean() == approx(
            values.mean(), abs=4 * math.sqrt(variance / len(results))
        )
        assert means.var() == approx(variance, rel=0.06)
    assert np.allclose(
        results.t,
        (results.mean_a - results.mean_b)
        / np.sqrt((results.var_a + results.var_b) / size),
    )
    assert np.allclose(
        results.df,
        (size - 1)
        * (results.var_a + results.var_b) ** 2
        / (results.var_a**2 + results.var_b**2),
    )
    assert np.allclose(
        results.p_value, student_t_p_value(results.t.to_numpy(), results.df.to_numpy())
    )


def test_resampling_depends_on_seed_not_row_order(spark):
    metric_df = make_user_metric_df(spark, {1: range(30), 2: range(40)})

    def run_with_seed(df, seed: int):
        return flatten_aa_tests(
            aa_tests(df, "x", ResamplingConfig(iterations=3001, seed=seed), (1, 2))
        )

    assert_same_table(
        run_with_seed(metric_df, 1),
        run_with_seed(
            metric_df.repartition(5).sortWithinPartitions("x", ascending=False), 1
        ),
    )
    assert (
        run_with_seed(metric_df, 1).intersect(run_with_seed(metric_df, 2)).count() == 0
    )


def test_aa_summary_handles_biased_constant_and_tiny_groups(spark):
    noise = np.random.default_rng(0).normal(size=3000)
    metric_df = make_user_metric_df(
        spark,
        {
            1: noise,
            2: noise[::-1],
            3: noise + 0.1,
            4: [0.1] * 9,
            5: [0.3] * 9,
            6: [1, 2, 3],
        },
    )
    config = ResamplingConfig(iterations=2000)
    actual = index_by_key(
        summarise_aa_tests(aa_tests(metric_df, "x", config), config),
        "group_a",
        "group_b",
    )
    assert (actual[1, 2].sample_size, actual[1, 2].split_ok, actual[1, 3].split_ok) == (
        500,
        True,
        False,
    )
    assert actual[4, 5][-3:] == (4, 0.0, True)
    assert actual[1, 6][-3:] == (1, None, None)


def test_aa_split_check_summary_and_output_tables(spark, data, users, tmp_path):
    [summary] = splits.aa_split_check(spark, data, output=str(tmp_path)).collect()
    a, b = get_group_samples(users)
    group_sizes = [len(values) for values in get_group_samples(users, "views")]
    assert summary[:5] == approx(
        (*group_sizes, 100 * group_sizes[0] / sum(group_sizes), a.mean(), b.mean())
    )
    assert_split_ok_consistent(summary, a, b)

    tables = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.glob("[a-z]*")
    }
    assert_same_table(tables["user_ctr"], run_duckdb_sql(data, splits_sql.USER_CTR))
    assert_same_table(
        tables["group_balance"], run_duckdb_sql(data, splits_sql.GROUP_BALANCE)
    )
    assert_same_table(
        tables["ctr_histogram"], run_duckdb_sql(data, splits_sql.CTR_HISTOGRAM)
    )
    assert_same_table(tables["pvalue_histogram"], splits.pvalue_histogram(spark, data))

    p_values = np.sort(tables["aa_tests"].toPandas().p_value)
    ecdf_steps = np.arange(10_001) / 10_000
    assert summary.significant_pct == approx(100 * np.mean(p_values <= 0.05))
    assert summary.uniform_gap == approx(
        max((ecdf_steps[1:] - p_values).max(), (p_values - ecdf_steps[:-1]).max())
    )
    bins = tables["pvalue_histogram"].orderBy("bin").toPandas()
    assert list(bins.tests) == list(np.histogram(p_values, 20, (0, 1))[0])
    assert (
        [*bins.bin_low, 1] == [0, *bins.bin_high] == [edge / 20 for edge in range(21)]
    )


def test_significant_share_by_metric(spark, data, users):
    actual = index_by_key(
        splits.significant_share_by_metric(spark, data), "metric", "alpha_pct"
    )
    assert actual.keys() == {
        (metric, pct) for metric in ("ctr", "likes", "views") for pct in (1, 5, 10)
    }
    for (metric, pct), row in actual.items():
        a, b = get_group_samples(users, metric)
        assert (row.sample_size, row.significant_pct) == (
            sample_size(a, b),
            approx_significant_pct(a, b, pct / 100),
        )


def test_power_curve(spark, data, users):
    actual = index_by_key(splits.resampled_power_curve(spark, data), "lift_pct")
    assert sorted(actual) == [0, 5, 10, 20, 50]
    for lift, row in actual.items():
        a, b = get_group_samples(users)
        b = b * (1 + lift / 100)
        assert row[1:] == (
            approx(a.mean()),
            approx(b.mean()),
            sample_size(a, b),
            approx_significant_pct(a, b),
        )


def test_aa_check_all_pairs(spark, data, users):
    actual = index_by_key(splits.aa_check_all_pairs(spark, data), "group_a", "group_b")
    groups = set(users.exp_group[users.views > 0])
    assert actual.keys() == {(a, b) for a in groups for b in groups if a < b}
    for pair, row in actual.items():
        a, b = get_group_samples(users, groups=pair)
        assert row[2:6] == approx((len(a), len(b), a.mean(), b.mean()))
        assert_split_ok_consistent(row, a, b)


def test_aa_check_by_platform(spark, data, users):
    actual = index_by_key(splits.aa_check_by_platform(spark, data), "platform")
    platforms = (
        users.query("views > 0 and exp_group in (2, 3)")
        .fillna({"platform": "unknown"})
        .groupby("platform")
    )
    assert actual.keys() == platforms.groups.keys()
    for platform, platform_users in platforms:
        a, b = get_group_samples(platform_users)
        assert actual[platform][1:3] == (len(a), len(b))
        assert_split_ok_consistent(actual[platform], a, b)


def test_pre_experiment_aa_checks(spark, data):
    query = f"""
        SELECT experiment_id, arm AS exp_group, user_id, {LIKES_VIEWS_AND_CTR}
        FROM ({experiments_sql.MEMBERS}) JOIN {EVENTS} USING (user_id)
        WHERE first_day - day BETWEEN 1 AND 7
        GROUP BY ALL ORDER BY ALL"""
    members = run_duckdb_sql(data, query).to_pandas()
    actual = index_by_key(
        experiments.experiment_aa_checks(spark, data), "experiment_id"
    )
    assert (
        sorted(actual)
        == run_duckdb_sql(data, "SELECT experiment_id FROM experiments ORDER BY 1")[
            0
        ].to_pylist()
    )
    for experiment_id, row in actual.items():
        a, b = get_group_samples(
            members[members.experiment_id == experiment_id], groups=("control", "test")
        )
        assert row[1:3] == (len(a), len(b))
        assert_split_ok_consistent(row, a, b)


def test_exact_sample(spark, data, users):
    sample = splits.sample_users_exact(spark, data).toPandas()
    assert len(sample.merge(users, on=["exp_group", "user_id", "ctr"])) == len(sample)
    for (_, group_sample), population in zip(
        sample.groupby("exp_group"), get_group_samples(users), strict=True
    ):
        assert sorted(group_sample.position) == list(
            range(1, sample_size(*get_group_samples(users)) + 1)
        )
        assert group_sample.user_id.is_unique and set(group_sample.group_users) == {
            len(population)
        }


def test_exact_sample_of_large_group_is_uniform_and_deterministic(spark):
    users = spark.range(200_000).selectExpr("id AS user_id", "1 AS exp_group")
    sample = sample_users(users, [1], 2000, seed=1)
    decile_counts = np.bincount(sample.toPandas().user_id // 20_000)
    assert decile_counts.sum() == 2000 and ((decile_counts - 200) ** 2 / 200).sum() < 28
    assert_same_table(sample, sample_users(users.repartition(3), [1], 2000, seed=1))
    assert sample.join(sample_users(users, [1], 2000, seed=2), "user_id").count() < 45


def test_raises_when_sample_size_exceeds_group_size(spark):
    metric_df = make_user_metric_df(spark, {1: range(9), 2: range(5)})
    assert sample_users(metric_df, [1, 2], 5).count() == 10
    with pytest.raises(ValueError, match="6 users from group 2"):
        sample_users(metric_df, [1, 2], 6)
    with pytest.raises(ValueError, match="group 3, which has 0"):
        sample_users(metric_df, [1, 3], 1)


def test_raises_when_seed_yields_too_few_candidates(spark):
    users = spark.range(2000).selectExpr("id AS user_id", "1 AS exp_group")
    high_hash_users = users.where("xxhash64(user_id, exp_group, 7) > 0")
    assert sample_users(high_hash_users, [1], 10, seed=8).count() == 10
    with pytest.raises(ArithmeticError, match="seed 7 shortlists fewer than 10"):
        sample_users(high_hash_users, [1], 10, seed=7)


@pytest.mark.parametrize(
    "limits", [{}, SMALL_BLOCK_SETTINGS], ids=["whole", "in blocks"]
)
def test_bootstrap_intervals_match_simulation(spark, data, users, limits):
    with settings(spark, limits):
        actual = index_by_key(
            bootstrap_pooled_ctr_intervals(splits.user_ctr(spark, data, groups=None)),
            "exp_group",
        )
    groups = users[users.views > 0].groupby("exp_group")
    assert actual.keys() == groups.groups.keys()
    for group, members in groups:
        likes = members.likes.to_numpy()
        views = members.views.to_numpy()
        indices = np.random.default_rng(0).integers(
            len(members), size=(40_000, len(members))
        )
        bounds = np.quantile(
            likes[indices].sum(axis=1) / views[indices].sum(axis=1), [0.025, 0.975]
        )
        assert actual[group][1:3] == approx((len(members), likes.sum() / views.sum()))
        assert actual[group][3:] == (
            approx(bounds, abs=0.07 * np.ptp(bounds))
            if len(members) >= 10
            else (None, None)
        )
