"""Test likelihood fits against direct maximisation, and sketches against exact counts."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from liftlab.operators.metrics.shrinkage import (
    fit_beta_prior,
    compute_smoothed_user_ctr,
)
from liftlab.operators.metrics.sketches import (
    approximate_percentiles,
    build_daily_user_sketches,
    estimate_rolling_users,
)
from liftlab.plans import loads, metrics, splits, splits_sql
from liftlab.plans.defaults import SPLIT_WEEK
from liftlab.plans.shared_sql import EVENTS, LIKES_VIEWS_AND_CTR, in_period_sql
from tests.brute_force import find_root
from tests.support import (
    assert_rows,
    assert_same_table,
    index_by_key,
    make_df,
    run_duckdb_sql,
)


def make_counts_df(spark, likes, views):
    return spark.createDataFrame(pd.DataFrame({"likes": likes, "views": views}))


def fit_mle_prior(
    successes: np.ndarray, views: np.ndarray, strength_guess: float
) -> tuple[float, float]:
    """Return the beta-binomial MLE (alpha, beta) by solving both score equations, expanded as per-view sums."""
    offsets = np.arange(views.max())
    histograms = [
        np.bincount(counts, minlength=len(offsets) + 1)
        for counts in (successes, views - successes, views)
    ]
    tail_counts = [len(views) - histogram.cumsum()[:-1] for histogram in histograms]

    def score_term(index: int, shape: float) -> float:
        return (tail_counts[index] / (shape + offsets)).sum()

    def solve_alpha(strength: float) -> float:
        return find_root(
            lambda alpha: score_term(1, strength - alpha) - score_term(0, alpha),
            0,
            strength,
        )

    strength = find_root(
        lambda strength: score_term(2, strength) - score_term(0, solve_alpha(strength)),
        strength_guess / 3,
        strength_guess * 3,
    )
    return solve_alpha(strength), strength - solve_alpha(strength)


def test_smoothed_user_ctr(spark, data):
    result = metrics.smoothed_user_ctr(spark, data)
    users_sql = f"SELECT user_id, {LIKES_VIEWS_AND_CTR} FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL"
    viewers = run_duckdb_sql(
        data, f"SELECT user_id, likes, views FROM ({users_sql}) WHERE views > 0"
    )
    assert_same_table(result.select(viewers.column_names), viewers)
    rows = result.toPandas()
    successes = np.minimum(rows.likes, rows.views)
    alpha, beta = fit_mle_prior(
        successes.to_numpy(),
        rows.views.to_numpy(),
        rows.prior_alpha[0] + rows.prior_beta[0],
    )
    assert np.allclose(
        rows[["prior_alpha", "prior_beta"]], [alpha, beta], rtol=1e-7, atol=0
    )
    assert np.allclose(
        rows.smoothed_ctr, (successes + alpha) / (rows.views + alpha + beta)
    )


@pytest.mark.parametrize("alpha, beta", [(0.02, 0.05), (2, 8), (1, 500), (600, 1400)])
def test_fit_recovers_known_prior(spark, alpha, beta):
    rng = np.random.default_rng(1)
    views = rng.integers(1, 600, 20_000)
    likes = rng.binomial(views, rng.beta(alpha, beta, len(views)))
    prior = fit_beta_prior(make_counts_df(spark, likes, views))
    assert prior == approx((alpha, beta), rel=0.2)
    assert prior == approx(fit_mle_prior(likes, views, alpha + beta), rel=1e-6)


def test_fit_recovers_very_strong_prior(spark):
    rng = np.random.default_rng(3)
    views = rng.integers(10**7, 10**8, 3000)
    likes = rng.binomial(views, rng.beta(4e6, 16e6, len(views)))
    assert fit_beta_prior(make_counts_df(spark, likes, views)) == approx(
        (4e6, 16e6), rel=0.1
    )


def test_fit_finds_mle_despite_high_volume_outlier(spark):
    rng = np.random.default_rng(2)
    views = np.append(rng.integers(5, 30, 150), 200_000)
    likes = rng.binomial(views, np.append(rng.beta(4, 16, 150), 0.2))
    assert fit_beta_prior(make_counts_df(spark, likes, views)) == approx(
        fit_mle_prior(likes, views, 20), rel=1e-6
    )


@pytest.mark.parametrize(
    "likes, views",
    [
        pytest.param([0, 0], [3, 5], id="no likes"),
        pytest.param([3, 9], [3, 5], id="only likes"),
        pytest.param([0, 1, 1], [1, 1, 1], id="single views"),
        pytest.param([0, 4], [6, 4], id="all or nothing"),
        pytest.param([2], [7], id="one user"),
        pytest.param([2, 2, 3] * 50, [10] * 150, id="steadier than chance"),
    ],
)
def test_fit_returns_none_when_mle_is_undefined(spark, likes, views):
    assert fit_beta_prior(make_counts_df(spark, likes, views)) is None


def test_smoothed_ctr_falls_back_to_pooled_rate_without_prior(spark):
    actions = [
        (1, 1, "view"),
        (1, 1, "like"),
        (1, 1, "like"),
        (2, 1, "view"),
        (3, 1, "like"),
    ]
    events = make_df(spark, "feed_actions", actions)
    assert_rows(
        compute_smoothed_user_ctr(events),
        [(1, 2, 1, None, None, 0.5), (2, 0, 1, None, None, 0.5)],
    )


def test_group_predictability(spark, data):
    query = f"""
        SELECT exp_group, user_id, {LIKES_VIEWS_AND_CTR}, count(DISTINCT day) AS days
        FROM {EVENTS} WHERE user_id IS NOT NULL AND exp_group IS NOT NULL AND {in_period_sql(SPLIT_WEEK)}
        GROUP BY ALL HAVING views > 0"""
    users = run_duckdb_sql(data, query).to_pandas()
    result = index_by_key(splits.group_predictability(spark, data), "exp_group")
    assert result.keys() == set(users.exp_group) - {2}
    for group, row in result.items():
        pair_users = users[users.exp_group.isin([2, group])]
        features = pair_users[["ctr", "views", "days"]].assign(
            views=np.log(pair_users.views)
        )
        label = pair_users.exp_group.to_numpy() == group
        design = np.column_stack(
            [
                np.ones(len(pair_users)),
                ((features - features.mean()) / features.std()).fillna(0),
            ]
        )
        weights = np.zeros(4)
        for _ in range(20_000):
            probability = 1 / (1 + np.exp(-design @ weights))
            weights += (
                design.T @ (label - probability) - weights * [0, 1, 1, 1]
            ) / len(pair_users)
        log_likelihood_ratio = np.log(
            np.where(
                label,
                probability / label.mean(),
                (1 - probability) / (1 - label.mean()),
            )
        ).sum()
        assert row[1:] == approx(
            (len(pair_users), *weights[1:], 2 * log_likelihood_ratio), abs=1e-5
        )


def test_group_predictability_is_empty_when_base_group_is_missing(spark, tiny_data):
    assert splits.group_predictability(spark, tiny_data, base_group=99).isEmpty()


def test_approx_active_users_is_exact_at_low_cardinality(spark, data):
    windows_sql = ", ".join(
        f"(SELECT count(DISTINCT user_id) FROM {EVENTS} e WHERE d.day - e.day BETWEEN 0 AND {n - 1}) AS users_{n}d"
        for n in (1, 7, 28)
    )
    daily_sql = f"SELECT day, count(*) AS events FROM {EVENTS} WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY day"
    assert_same_table(
        loads.approx_active_users(spark, data),
        run_duckdb_sql(data, f"SELECT *, {windows_sql} FROM ({daily_sql}) d"),
    )


def test_rolling_user_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    events = spark.range(600_000).selectExpr(
        "id % 200000 + id DIV 200000 * 50000 AS user_id",
        "0L AS post_id",
        "'view' AS action",
        "timestampadd(DAY, id DIV 200000, TIMESTAMP_NTZ '2024-01-01') AS time",
        "1 AS exp_group",
    )
    estimates = estimate_rolling_users(build_daily_user_sketches(events), [1, 2]).drop(
        "events"
    )
    for row, exact in zip(
        estimates.orderBy("day").collect(), [200_000, 250_000, 250_000], strict=True
    ):
        assert row[1:] == approx((200_000, exact), rel=0.03)
    sketches_with_duplicates = build_daily_user_sketches(
        events.union(events).repartition(3)
    )
    assert_same_table(
        estimates,
        estimate_rolling_users(sketches_with_duplicates, [1, 2]).drop("events"),
    )


def assert_percentile_rank(values: np.ndarray, pct: int, estimate: float):
    assert estimate in values
    assert (
        np.mean(values < estimate) <= (pct + 0.05) / 100
        and np.mean(values <= estimate) >= (pct - 0.05) / 100
    )


def test_ctr_quantiles(spark, data):
    weekly_groups = (
        run_duckdb_sql(data, splits_sql.WEEKLY_USER_CTR)
        .to_pandas()
        .groupby(["week_start", "exp_group"])
    )
    result = index_by_key(
        splits.approx_ctr_quantiles(spark, data), "week_start", "exp_group", "pct"
    )
    assert len(result) == 7 * len(weekly_groups)
    for (*key, pct), row in result.items():
        values = weekly_groups.get_group(tuple(key)).ctr.to_numpy()
        assert row.users == len(values)
        assert_percentile_rank(values, pct, row.ctr)


def test_approximate_percentiles_on_large_input(spark):
    df = spark.range(500_000).selectExpr("double(xxhash64(id)) AS x")
    for row in approximate_percentiles(df, "x", [], [5, 50, 99]).collect():
        assert_percentile_rank(df.toArrow()["x"].to_numpy(), row.pct, row.x)
