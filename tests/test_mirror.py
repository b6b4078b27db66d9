"""Keeping catalog tables up to date load by load, and following them as streams."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from liftlab.plans import (
    loads,
    loads_sql,
    metrics_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)
from liftlab.sources.catalog import CatalogTable
from liftlab.sources.schemas import LOAD_TIME_COLUMNS, SchemaError
from liftlab.stores.mirror import Mirror
from liftlab.streaming.runner import Pace
from tests.support import (
    add_file,
    assert_same_table,
    plan_of,
    plans_of_checkpoints_and_writes,
    read_arrow,
    run_duckdb_sql,
    settings,
)

STREAM_REFERENCE_SQL = {
    streams.stream_daily_metrics: metrics_sql.ALL_DAILY_METRICS,
    streams.stream_user_ctr: streams_sql.RUNNING_USER_CTR,
    streams.stream_post_first_seen: streams_sql.REGISTERED_POSTS,
    streams.stream_split_monitor: streams_sql.DAILY_SPLIT_CHECKS,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_load_action_lines: streams_sql.DELIVERED_FILES,
    streams.stream_series_alerts: streams_sql.OPEN_ALERTS,
}


def events(spark, first: int, end: int, user: str = "nullif(id % 37, 5)"):
    """A hundred rows to a load, of which many are equal."""
    load = "timestampadd(HOUR, id DIV 100, TIMESTAMP_NTZ '2024-01-01 00:00:00')"
    return spark.range(first, end, 1, 3).selectExpr(
        f"{user} AS user_id", "id % 2 AS post_id", f"{load} AS loaded_at"
    )


@pytest.fixture
def table(spark, tmp_path) -> CatalogTable:
    return CatalogTable(spark, f"mirrors.{tmp_path.name}")


@pytest.fixture
def mirror(table, tmp_path) -> Mirror:
    return Mirror(table, "loaded_at", str(tmp_path), buckets=4)


def test_new_late_and_grown_loads_are_added_once_and_no_file_is_rewritten(
    spark, table, mirror, tmp_path
):
    assert mirror.catch_up(events(spark, 0, 0)) == 0 and table.read().isEmpty()
    assert mirror.catch_up(events(spark, 100, 450), batches=2) == 350
    files = set(tmp_path.glob("*/*.parquet"))
    whole = events(spark, 0, 900)
    assert (
        mirror.catch_up(whole.select(*reversed(whole.columns))) == 550
        and mirror.catch_up(whole) == 0
    )
    assert_same_table(table.read(), whole)
    assert files < set(tmp_path.glob("*/*.parquet"))

    buckets = {}
    for file in tmp_path.glob("*/*.parquet"):
        users = [
            user
            for user in pq.read_table(file)["user_id"].to_pylist()
            if user is not None
        ]
        bucket = re.search(r"_(\d+)\.", file.name)[1]
        assert users == sorted(users) and all(
            buckets.setdefault(user, bucket) == bucket for user in users
        )


def test_a_run_that_stopped_with_half_its_files_in_place_is_completed(
    spark, table, mirror
):
    mirror.catch_up(events(spark, 0, 300))
    append = CatalogTable.append

    def append_half(self, rows):
        append(self, rows.filter("pmod(hash(user_id), 4) < 2"))
        raise InterruptedError("stopped by the test")

    with patch.object(CatalogTable, "append", append_half), pytest.raises(
        InterruptedError
    ):
        mirror.catch_up(events(spark, 0, 600))
    assert 300 < table.read().count() < 600
    mirror.catch_up(events(spark, 0, 700))
    assert_same_table(table.read(), events(spark, 0, 700))


def test_a_usual_run_reads_only_the_new_loads_of_either_side(
    spark, mirror, tmp_path_factory
):
    source = str(tmp_path_factory.mktemp("source") / "events")
    events(spark, 0, 500).write.parquet(source)
    mirror.catch_up(events(spark, 0, 300))
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), plans_of_checkpoints_and_writes() as plans:
        mirror.catch_up(spark.read.parquet(source))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    of_table = [scan for scan in scans if "spark_catalog.mirrors" in scan]
    of_source = [scan for scan in scans if scan not in of_table and "user_id" in scan]
    assert of_table and all(
        "GreaterThan(loaded_at,2024-01-01T02:00)" in scan for scan in of_table
    )
    assert of_source and all(
        "GreaterThanOrEqual(loaded_at,2024-01-01T03:00)" in scan for scan in of_source
    )


def test_expired_loads_stay_and_lost_rows_other_columns_and_foreign_tables_are_refused(
    spark, table, mirror, tmp_path
):
    mirror.catch_up(events(spark, 0, 300))
    assert mirror.catch_up(events(spark, 200, 400)) == 100
    with pytest.raises(ValueError, match="rows that the source has lost"):
        mirror.catch_up(events(spark, 250, 600))
    with pytest.raises(SchemaError):
        mirror.catch_up(events(spark, 0, 600).drop("post_id"))
    assert_same_table(table.read(), events(spark, 0, 400))

    events(spark, 0, 100).write.saveAsTable("mirrors.theirs")
    with pytest.raises(FileExistsError):
        Mirror(table.beside("theirs"), "loaded_at", str(tmp_path)).catch_up(
            events(spark, 0, 200)
        )


@pytest.mark.parametrize("rows_per_task", ["100", "400"])
def test_the_crowded_users_after_appending_are_those_of_the_whole_table(
    spark, table, tmp_path, rows_per_task
):
    def set_apart() -> set:
        return {
            row.user_id
            for part in table.parts()[1:]
            for row in part.select("user_id").distinct().collect()
        }

    with settings(spark, {"spark.liftlab.rowsPerTask": rows_per_task}):
        table.publish(
            events(spark, 0, 1000, "if(id < 200, -1, id)"), str(tmp_path), buckets=4
        )
        assert set_apart() == set()
        table.append(events(spark, 0, 300, "-1L"))
        assert set_apart() == {-1}
        table.append(events(spark, 0, 1000, "bigint(NULL)"))
        assert set_apart() == {None}
    assert sum(part.count() for part in table.parts()) == 2300


def test_jobs_and_streams_follow_the_feed_by_name_while_it_grows(
    spark, tiny_data, tmp_path
):
    def follow(job):
        pace = Pace(files_per_batch=7) if job is streams.stream_user_ctr else Pace()
        return job(
            spark, "followed", pace=pace, output=str(tmp_path / job.__name__)
        ).toArrow()

    data = Path(tmp_path, "data")
    for part in range(2):
        for name in LOAD_TIME_COLUMNS:
            rows = read_arrow(tiny_data, name)
            add_file(
                data, name, rows.take(np.array_split(np.arange(len(rows)), 2)[part])
            )
        report = loads.catalog_feed_upsert(
            spark, str(data), "followed", 4, 1, str(tmp_path / "tables")
        )
        with ThreadPoolExecutor(len(STREAM_REFERENCE_SQL)) as pool:
            results = list(pool.map(follow, STREAM_REFERENCE_SQL))

    assert_same_table(report, run_duckdb_sql(tiny_data, loads_sql.LOADS_BY_DAY))
    for result, statement in zip(results, STREAM_REFERENCE_SQL.values()):
        assert_same_table(result, run_duckdb_sql(tiny_data, statement))
    users = splits.user_ctr(spark, "followed")
    assert "Exchange" not in plan_of(users)
    assert_same_table(users, run_duckdb_sql(tiny_data, splits_sql.USER_CTR))

    log = CatalogTable(spark, "followed.feed_actions")
    log.publish(log.read(), str(tmp_path / "compacted"), buckets=4)
    with pytest.raises(FileExistsError, match="choose another folder"):
        follow(streams.stream_user_ctr)
