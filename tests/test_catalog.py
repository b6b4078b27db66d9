"""Tests for publishing the feed to the catalog and running jobs against catalog tables."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from liftlab.cli import main
from liftlab.plans import (
    experiments,
    experiments_sql,
    loads,
    loads_sql,
    metrics,
    metrics_sql,
    splits,
    splits_sql,
    streams,
)
from liftlab.sources.catalog import CatalogTable
from liftlab.sources.feed import read_events, read_table, compute_per_user
from liftlab.sources.schemas import SchemaError
from tests.support import assert_same_table, make_df, plan_of, run_duckdb_sql, settings


@pytest.fixture(scope="module")
def published(spark, tiny_data, tmp_path_factory) -> Path:
    """Publish the tiny feed to the ``warehouse`` database, plus a copy of its event log named after a SQL keyword."""
    output_dir = tmp_path_factory.mktemp("published")
    loads.catalog_feed_tables(spark, tiny_data, "warehouse", buckets=4)
    loads.catalog_event_log(
        spark, tiny_data, "warehouse", "from", buckets=4, output=str(output_dir)
    )
    return output_dir


def test_published_event_log_and_daily_metrics_match_source(
    spark, tiny_data, published
):
    assert_same_table(
        spark.table("warehouse.`from`"), run_duckdb_sql(tiny_data, "FROM feed_actions")
    )
    daily_df = spark.read.parquet(str(published / "daily_metrics"))
    assert_same_table(daily_df, run_duckdb_sql(tiny_data, metrics_sql.DAILY_METRICS))


def test_rows_are_bucketed_and_sorted_by_user_id(published):
    bucket_by_user = {}
    for file in published.glob("published/*/*.parquet"):
        user_ids = [
            user_id
            for user_id in pq.read_table(file)["user_id"].to_pylist()
            if user_id is not None
        ]
        bucket = re.search(r"_(\d+)\.", file.name)[1]
        assert user_ids == sorted(user_ids) and all(
            bucket_by_user.setdefault(user_id, bucket) == bucket for user_id in user_ids
        )
    assert len(set(bucket_by_user.values())) == 4


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (splits.user_ctr, "warehouse.from", splits_sql.USER_CTR),
        (splits.segment_balance, "warehouse.from", splits_sql.SEGMENT_BALANCE),
        (metrics.sql_report, "warehouse.from", metrics_sql.ACTIONS_BY_GROUP),
        (
            metrics.session_metrics,
            "spark_catalog.warehouse.from",
            metrics_sql.DAILY_SESSIONS,
        ),
        (metrics.event_log_audit, "warehouse", metrics_sql.EVENT_LOG_AUDIT),
        (
            experiments.experiment_scorecard,
            "warehouse",
            experiments_sql.EXPERIMENT_SCORECARD,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_catalog_source_gives_same_result_as_file_source(
    spark, tiny_data, published, job, name, statement
):
    assert_same_table(job(spark, name), run_duckdb_sql(tiny_data, statement))


def test_bucketing_avoids_shuffle_in_user_aggregation_and_profile_join(
    spark, published
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = read_events(spark, "warehouse").join(
            read_table(spark, "warehouse", "feed_users"), "user_id"
        )
        for plan in map(plan_of, (splits.user_ctr(spark, "warehouse.from"), joined_df)):
            assert "Exchange" not in plan and "Bucketed: true" in plan


@pytest.mark.parametrize("guest", ["0L", "NULL"])
def test_skewed_user_is_split_across_write_and_read_tasks(spark, tmp_path, guest):
    events_df = spark.range(0, 30_000, 1, 6).selectExpr(
        f"if(id % 2 = 0, {guest}, nullif(id % 501, 7)) AS user_id",
        *(
            "1L AS post_id",
            "'view' AS action",
            "TIMESTAMP_NTZ '2023-12-23 10:00:00' AS time",
            "2 AS exp_group",
        ),
    )
    table = CatalogTable(spark, "crowded_log")
    with settings(spark, {"spark.liftlab.rowsPerTask": "1000"}):
        table.publish(events_df, str(tmp_path), buckets=8)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("*/*.parquet"))
        < 7000
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "64"}):
        for part_df in [*table.parts(), table.read()]:
            assert (
                part_df.selectExpr("spark_partition_id() AS task")
                .toPandas()
                .task.value_counts()
                .max()
                < 7000
            )
    user_counts_df = compute_per_user(
        spark, "crowded_log", lambda df: df.groupBy("user_id").count()
    )
    assert plan_of(user_counts_df).count("Exchange") == 1
    assert_same_table(user_counts_df, events_df.groupBy("user_id").count())


def test_publish_scans_input_once_to_count_and_once_to_write(spark, tmp_path):
    def count_read(row: tuple) -> tuple:
        rows_read.add(1)
        return row

    rows_read = spark.sparkContext.accumulator(0)
    rows = [(None if n % 9 == 0 else n % 50, n % 2) for n in range(900)]
    events_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3).map(count_read),
        "user_id bigint, post_id bigint",
    )
    table = CatalogTable(spark, "counted_log")
    with patch.object(
        CatalogTable,
        "_as_plain_files",
        side_effect=AssertionError("the new files were read back"),
    ):
        table.publish(events_df, str(tmp_path), buckets=8)
    assert rows_read.value == 2 * len(rows)
    assert len(list(tmp_path.glob("*/*.parquet"))) == 8
    assert Counter(map(tuple, table.read().collect())) == Counter(rows)


@pytest.mark.parametrize("size", [0, 6000])
@pytest.mark.parametrize("buckets", [1, 3, 20])
def test_bucketing_preserves_rows_with_skewed_null_and_duplicate_user_ids(
    spark, tmp_path, size, buckets
):
    events_df = spark.range(0, size, 1, 6).selectExpr(
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 401 END AS user_id",
        "timestampadd(SECOND, nullif(id % 97, 3), TIMESTAMP_NTZ '2023-12-23 10:00:00') AS time",
    )
    table = CatalogTable(spark, "uneven_log")
    with settings(spark, {"spark.liftlab.rowsPerTask": "100"}):
        table.publish(events_df, str(tmp_path), buckets)
    assert Counter(table.read().collect()) == Counter(events_df.collect())
    assert all(
        pq.read_metadata(file).num_rows < 1000 for file in tmp_path.glob("*/*.parquet")
    )
    assert spark.table("uneven_log").where("user_id = -1").count() == size // 5


def test_rerun_can_overwrite_its_source_table_and_failed_publish_leaves_it_intact(
    spark, tiny_data, tmp_path
):
    cli_args = ["--database", "reruns", "--output", str(tmp_path), "--show", "0"]
    main(["catalog_event_log", "--data", tiny_data, *cli_args])
    previous_version_df = spark.table("reruns.events")
    main(["catalog_event_log", "--data", "reruns.events", "--buckets", "3", *cli_args])
    failing_df = spark.table("reruns.events").selectExpr(
        "*", "int(raise_error('disk full')) AS more"
    )
    with pytest.raises(Exception, match="disk full"):
        CatalogTable(spark, "reruns.events").publish(
            failing_df, str(tmp_path / "published")
        )

    assert [
        table.name
        for table in spark.catalog.listTables("reruns")
        if not table.isTemporary
    ] == ["events"]
    assert len(list(tmp_path.glob("published/*"))) == 2
    assert spark.table("reruns.events").count() == previous_version_df.count()
    history_df = spark.read.parquet(str(tmp_path / "user_history"))
    assert_same_table(history_df, run_duckdb_sql(tiny_data, loads_sql.USER_HISTORY))


def test_rejects_missing_invalid_and_unowned_tables(spark, tiny_data, published):
    for name in ("warehouse.nothing", "nowhere.events", "nothing"):
        with pytest.raises(ValueError, match=f"no table, database or folder {name}"):
            splits.user_ctr(spark, name)
    invalid_df = make_df(spark, "feed_actions", [(1, 1, "view")]).selectExpr(
        "string(user_id)", "action", "time", "exp_group"
    )
    invalid_df.write.saveAsTable("warehouse.theirs")
    for job in (splits.user_ctr, metrics.daily_metrics):
        with pytest.raises(
            SchemaError, match="user_id is string instead of bigint; post_id is missing"
        ):
            job(spark, "warehouse.theirs")
    with pytest.raises(FileExistsError):
        loads.catalog_event_log(spark, tiny_data, "warehouse", "theirs")
    assert spark.table("warehouse.theirs").count() == 1
    with pytest.raises(ValueError, match="a stream follows the files"):
        streams.stream_user_ctr(spark, "jdbc:derby:memory:warehouse")


def test_temp_view_is_valid_source_for_batch_but_not_streaming(spark, tiny_data):
    read_table(spark, tiny_data, "feed_actions").createOrReplaceTempView(
        "log_of_this_session"
    )
    assert_same_table(
        splits.user_ctr(spark, "log_of_this_session"),
        run_duckdb_sql(tiny_data, splits_sql.USER_CTR),
    )
    with pytest.raises(ValueError, match="no files of its own"):
        streams.stream_user_ctr(spark, "log_of_this_session")


@pytest.mark.parametrize(
    ("users", "crowded"),
    [([None] * 50 + [7] * 40 + [8] * 12 + [1, 2], {None, 7}), ([], set())],
)
def test_publish_scans_per_user_counts_only_twice(spark, tmp_path, users, crowded):
    events_df = spark.createDataFrame(
        [(user_id,) for user_id in users], "user_id bigint"
    )
    table = CatalogTable(spark, "counted.events")
    with (
        settings(spark, {"spark.liftlab.rowsPerTask": "10"}),
        patch.object(
            ClassicFrame, "collect", autospec=True, side_effect=ClassicFrame.collect
        ) as collect_spy,
    ):
        table.publish(events_df, str(tmp_path), buckets=4)
    assert (
        sum(
            "ExistingRDD" in plan_of(call.args[0])
            for call in collect_spy.call_args_list
        )
        == 2
    )
    assert set(table.noted("liftlab.crowded_users")) == crowded
    assert Counter(
        user_id for part_df in table.parts() for (user_id,) in part_df.collect()
    ) == Counter(users)
