"""Tests for allocating draws across blocks, distributed row numbering and the stratified split."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from liftlab.kernels.draws import hypergeometric_split
from liftlab.operators.blocks import build_block_tasks, batch_iterations
from liftlab.operators.experiments.resampling import (
    ResamplingConfig,
    aa_tests,
    summarise_aa_tests,
)
from liftlab.operators.experiments.sampling import sample_users
from liftlab.operators.experiments.stratified import split_users
from liftlab.plans import splits
from liftlab.plans.defaults import SPLIT_WEEK
from liftlab.plans.shared_sql import EVENTS, LIKES_VIEWS_AND_CTR, in_period_sql
from liftlab.sources.feed import read_events, read_table
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    run_duckdb_sql,
    settings,
)


def shares(weights: list[int], size: int, iterations: int) -> np.ndarray:
    blocks = pa.StructArray.from_arrays(
        [pa.array(range(len(weights))), pa.array(weights)], ["block", "weight"]
    )
    draw_counts = np.zeros((iterations, len(weights)), int)
    for block, iteration, draws in hypergeometric_split(
        blocks, list(range(iterations)), size, seed=-5
    ):
        draw_counts[iteration, block] = draws
    return draw_counts


def test_draw_allocation_is_multivariate_hypergeometric_at_any_scale():
    weights = [1, 4, 2, 3]
    observed = Counter(map(tuple, shares([1, 4, 2, 3], 4, 40_000).tolist()))
    pmf = {
        split: math.prod(map(math.comb, weights, split)) / math.comb(10, 4)
        for split in observed
    }
    assert sum(pmf.values()) == approx(1)
    assert all(
        abs(observed[split] - 40_000 * p) < 4 * math.sqrt(40_000 * p)
        for split, p in pmf.items()
    )
    assert shares([3 * 10**10, 10**10], 400, 500).mean(axis=0) == approx(
        [300, 100], abs=2
    )


@pytest.mark.parametrize("block_rows", [10_000, 500, 5])
def test_total_draws_are_independent_of_block_count(spark, block_rows):
    users = spark.range(5000).selectExpr("id", "1 AS population")
    batches = batch_iterations(
        spark.range(1).selectExpr("1 AS population", "20 AS size"),
        300,
        "100",
        1,
        ["population"],
    )
    with settings(spark, {"spark.liftlab.blockRows": str(block_rows)}):
        tasks = build_block_tasks(
            users, batches, ["id"], "id", hypergeometric_split
        ).collect()
    assert sum(sum(task.draws) for task in tasks) == 300 * 20
    assert all(0 < draws <= len(task.members) for task in tasks for draws in task.draws)
    assert len({task.seed for task in tasks}) == len(tasks)


def test_false_positive_rate_matches_alpha_for_multi_block_vs_single_block_group(spark):
    users = spark.range(60_000).selectExpr(
        "id AS user_id", "int(id < 10000) AS exp_group", "id % 100 AS x"
    )
    config = ResamplingConfig(sample_size=50)
    with settings(spark, {"spark.liftlab.blockRows": "10000"}):
        assert summarise_aa_tests(
            aa_tests(users, "x", config), config
        ).first().significant_pct == approx(5, abs=0.7)


def test_large_sample_row_numbering_is_distributed_across_partitions(spark):
    users = spark.range(200_000).selectExpr("id AS user_id", "1 AS exp_group")
    with settings(spark, LARGE_SCALE_SETTINGS):
        sample = (
            sample_users(users, [1], 100_000)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert sample.task.nunique() == 8 and sample.task.value_counts().max() < 0.3 * len(
        sample
    )
    user_hashes = users.selectExpr(
        "user_id", "xxhash64(user_id, exp_group, 42) AS ticket"
    ).toPandas()
    assert list(sample.sort_values("position").user_id) == list(
        user_hashes.sort_values("ticket").user_id[:100_000]
    )
    assert sorted(sample.position) == list(range(1, 100_001))


def test_every_stratum_is_split_exactly_in_half(spark, data, tmp_path):
    assignments = splits.stratified_user_split(spark, data, output=str(tmp_path))
    query = f"""
        SELECT user_id, coalesce(platform, 'unknown') AS platform, coalesce(channel, 'unknown') AS channel, ctr
        FROM (SELECT DISTINCT user_id FROM feed_actions WHERE user_id IS NOT NULL)
        LEFT JOIN (SELECT user_id, {LIKES_VIEWS_AND_CTR} FROM {EVENTS} WHERE {in_period_sql(SPLIT_WEEK)} GROUP BY 1)
            USING (user_id)
        LEFT JOIN feed_users USING (user_id)"""
    assert_same_table(
        assignments["user_id", "platform", "channel", "ctr"],
        run_duckdb_sql(data, query),
    )
    assignments = assignments.toPandas()
    for _, stratum in assignments.sort_values("position").groupby(
        ["platform", "channel"]
    ):
        n = len(stratum)
        assert list(stratum.position) == list(range(1, n + 1)) and set(
            stratum.stratum_users
        ) == {n}
        assert list(stratum.arm) == ["test"] * (n // 2) + ["control"] * (n // 2) + [
            "holdout"
        ] * (n % 2)
        assert n <= 30 or abs(
            stratum.position.corr(stratum.user_id.rank())
        ) < 4 / math.sqrt(n - 1)
    [aa_check] = spark.read.parquet(str(tmp_path / "aa_check")).collect()
    ctr_by_arm = assignments.groupby("arm").ctr
    assert (aa_check.n_a, aa_check.mean_b) == approx(
        (ctr_by_arm.count()["control"], ctr_by_arm.mean()["test"])
    )


def test_split_depends_on_seed_not_partitioning_or_spark_config(spark, sample_data):
    events = read_events(spark, sample_data)
    profiles = read_table(spark, sample_data, "feed_users")
    seed_1_split, seed_2_split = (
        split_users(events, profiles, SPLIT_WEEK, ["city"], seed).toArrow()
        for seed in (1, 2)
    )
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "37"}
    ):
        assert_same_table(
            split_users(events.repartition(5), profiles, SPLIT_WEEK, ["city"], 1),
            seed_1_split,
        )
    joined = seed_1_split.to_pandas().merge(seed_2_split.to_pandas(), on="user_id")
    assert (joined.arm_x == joined.arm_y).mean() == approx(0.5, abs=0.05)
