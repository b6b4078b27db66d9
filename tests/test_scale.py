"""Scalability tests for large and skewed data: query plans, join strategies and splitting hot keys into blocks."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from liftlab.operators.blocks import with_block
from liftlab.operators.skew import (
    join_lookup,
    prefilter_with_bloom,
    prefilter_by_keys,
    salted_join,
)
from liftlab.plans import experiments, impact, loads, metrics, splits, streams
from liftlab.sources.feed import read_events
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    plan_of,
    plans_of_checkpoints_and_writes,
    settings,
)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are exact duplicates with key 0 and some keys are null."""
    return spark.range(0, 24_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 4000, 1)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(6000).selectExpr("id DIV 2 AS key", "id AS label")


def test_predicate_pushdown_and_column_pruning(spark, tiny_data):
    plan = plan_of(splits.user_ctr(spark, tiny_data))
    assert (
        "GreaterThanOrEqual(time,2023-12-22T00:00)" in plan
        and "LessThan(time,2023-12-29T00:00)" in plan
    )
    assert "In(exp_group, [2,3])" in plan
    assert (
        "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz,exp_group:int>"
        in plan
    )

    plan = plan_of(metrics.daily_metrics(spark, tiny_data))
    assert (
        plan.count("FileScan") == 2
        and "ReadSchema: struct<post_id:bigint,time:timestamp_ntz>" in plan
    )
    with plans_of_checkpoints_and_writes() as first_pass_plans:
        second_pass_plan = plan_of(experiments.experiment_scorecard(spark, tiny_data))
    assert "GreaterThanOrEqual(time,2023-12-15T00:00)" in "".join(first_pass_plans)
    assert (
        "GreaterThanOrEqual(time,2023-12-22T00:00), LessThan(time,2023-12-23T00:00)"
        in second_pass_plan
    )
    assert "GreaterThanOrEqual(day,2023-12-29)" in plan_of(
        impact.impact_summary(spark, tiny_data)
    )


def test_partition_pruning_on_log_partitioned_by_day(spark, tiny_data, tmp_path):
    read_events(spark, tiny_data).write.partitionBy("day").parquet(
        str(tmp_path / "feed_actions.parquet")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2023-12-22",
        plan_of(splits.user_ctr(spark, str(tmp_path))),
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, lookup):
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.liftlab.broadcastBytes": "200000"}
    ):
        assert "SortMergeJoin" not in plan_of(join_lookup(skewed, lookup, ["key"]))
        wide_lookup = lookup.withColumn("text", expr("repeat('x', 100)"))
        assert "SortMergeJoin" in plan_of(join_lookup(skewed, wide_lookup, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, lookup, how):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_same_table(
            salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, lookup):
    with settings(spark, {**LARGE_SCALE_SETTINGS, "spark.liftlab.rowsPerTask": "1000"}):
        joined = (
            salted_join(skewed, lookup, ["key"])
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert joined[joined.key == 0].task.value_counts(normalize=True).max() < 0.4


def test_salted_join_skips_counting_facts_given_precomputed_key_counts(spark, skewed):
    key_counts = spark.createDataFrame(
        skewed.groupBy("key").count().toDF("key", "facts").toArrow()
    )
    with settings(spark, {**LARGE_SCALE_SETTINGS, "spark.liftlab.rowsPerTask": "1000"}):
        with plans_of_checkpoints_and_writes() as plans:
            joined = salted_join(skewed, key_counts, ["key"], sizes="facts")
        assert_same_table(joined, skewed.join(key_counts, "key"))
        joined = joined.withColumn("task", spark_partition_id()).toPandas()
    assert (
        "Range" not in "".join(plans)
        and joined[joined.key == 0].task.value_counts(normalize=True).max() < 0.4
    )


def test_prefilter_keeps_all_matching_rows(spark, skewed):
    keys_df = spark.createDataFrame([(None,), (5,)], "key int")
    assert_same_table(
        prefilter_by_keys(skewed, keys_df, ["key"]),
        skewed.where("key IS NULL OR key = 5"),
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_same_table(
            prefilter_by_keys(skewed, keys_df, ["key"]),
            skewed.where("key IS NULL OR key = 5"),
        )


def test_salted_join_salts_any_number_of_hot_keys(spark, lookup):
    facts = spark.range(90_000).selectExpr("id % 1500 AS key", "id")
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined = (
            salted_join(facts, lookup, ["key"])
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert joined.groupby("key").task.nunique().min() > 1


def test_raw_events_are_shuffled_only_for_partial_days(spark, tiny_data):
    with (
        settings(spark, LARGE_SCALE_SETTINGS),
        plans_of_checkpoints_and_writes() as plans,
        patch("liftlab.operators.skew.salted_join", wraps=salted_join) as join_spy,
    ):
        plans.append(plan_of(experiments.experiment_user_metrics(spark, tiny_data)))
    assert sum(len(re.findall("FileScan.*feed_actions", plan)) for plan in plans) == 2
    shuffled_df, lookup_df, join_keys = join_spy.call_args.args
    assert (
        join_keys == ["user_id", "day"]
        and not shuffled_df.isEmpty()
        and shuffled_df.join(lookup_df, join_keys, "anti").isEmpty()
    )


@pytest.mark.parametrize(
    "job",
    [
        loads.load_action_lines,
        loads.merge_action_lines,
        streams.stream_load_action_lines,
    ],
)
def test_export_lines_are_parsed_once(spark, tiny_data, job):
    with plans_of_checkpoints_and_writes() as plans:
        job(spark, tiny_data)
    assert sum("split(line" in plan for plan in plans) == 1


def test_with_block_splits_only_hot_keys_into_bounded_blocks(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key", "id")
    blocks = (
        with_block(df, "key", ["id"], 1000).groupBy("key", "block").count().toPandas()
    )
    assert blocks["count"].sum() == 30_000 and blocks["count"].max() < 1150
    assert blocks[blocks.key >= 0].key.is_unique


@pytest.mark.parametrize(
    "job", [splits.aa_resampled_tests, experiments.experiment_user_metrics]
)
def test_recomputation_is_deterministic_after_shuffle_output_loss(
    spark, tiny_data, job
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        result = job(spark, tiny_data)
        expected = result.toArrow()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_table(result, expected)


@pytest.mark.parametrize(
    ("keys", "limits", "share"),
    [
        (1000, {}, 0.02),
        (20_000_000, {}, 0.01),
        (2_000_000, {"spark.liftlab.filterBytes": "1000000"}, 0.18),
    ],
    ids=["few keys", "many keys", "four bits a key"],
)
def test_bloom_filter_size_scales_with_key_count(spark, keys, limits, share):
    with settings(spark, limits):
        matched_ids = (
            prefilter_with_bloom(
                spark.range(keys - 1000, keys + 200_000), spark.range(keys), ["id"]
            )
            .toPandas()
            .id
        )
    assert (matched_ids < keys).sum() == 1000 and (
        matched_ids >= keys
    ).sum() < share * 200_000
