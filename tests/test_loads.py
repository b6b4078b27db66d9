"""Tests for the table load jobs: failure recovery, idempotent reruns and incremental input."""

from datetime import date, datetime

import pyarrow.compute as pc
import pytest

from liftlab.operators.metrics.daily import compute_daily_metrics_by_group
from liftlab.periods import Period
from liftlab.plans import impact, loads, loads_sql, metrics_sql, shared_sql, splits_sql
from liftlab.plans.defaults import SPLIT_WEEK, TESTED_GROUPS
from liftlab.sources.feed import read_events
from liftlab.stores.daily import DailyMetrics
from liftlab.stores.loads import get_high_water_mark
from liftlab.stores.series import SeriesValues
from liftlab.stores.user_days import UserDays
from tests.support import (
    add_file,
    make_arrow_table,
    assert_rows,
    assert_same_table,
    write_data_folder,
    make_df,
    read_arrow,
    make_readings,
    run_duckdb_sql,
    run_with_injected_failures,
)

REFERENCE_SQL = {
    loads.event_log_extract: loads_sql.EVENT_LOG_EXTRACT,
    loads.load_action_lines: loads_sql.PARSED_LINES,
    loads.merge_action_lines: loads_sql.MERGED_LOG_DAYS,
    loads.daily_metrics_backfill: loads_sql.DAILY_HISTORY,
    loads.daily_metrics_upsert: loads_sql.RESTATED_DAILY_METRICS,
    loads.user_day_upsert: loads_sql.USER_DAYS,
    loads.metric_series_upsert: shared_sql.SERIES_VALUES,
}
QUARANTINE_SQL = {
    "quarantined_lines": f"""
        SELECT l.*, status FROM action_lines l JOIN ({loads_sql.PARSED_LINES}) USING (line_id) WHERE status <> 'ok'
    """,
    "unusable_readings": """
        SELECT *, count(*) AS copies FROM metric_readings WHERE isfinite(value) IS NOT TRUE GROUP BY ALL
    """,
}


def assert_quarantines(spark, output_dir, data_dir):
    for table_name, query in QUARANTINE_SQL.items():
        if (output_dir / table_name).exists():
            expected = run_duckdb_sql(data_dir, query)
            assert_same_table(
                spark.read.parquet(str(output_dir / table_name)).select(
                    expected.column_names
                ),
                expected,
            )


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_recovers_from_failures_and_is_idempotent(
    spark, damaged_data, tmp_path, job
):
    expected = run_duckdb_sql(damaged_data, REFERENCE_SQL[job])
    assert_same_table(
        run_with_injected_failures(
            lambda: job(spark, damaged_data, output=str(tmp_path))
        ),
        expected,
    )
    assert_same_table(job(spark, damaged_data, output=str(tmp_path)), expected)
    assert_quarantines(spark, tmp_path, damaged_data)


@pytest.mark.parametrize(
    "job, table, clock",
    [
        (loads.user_day_upsert, "feed_actions", "loaded_at"),
        (loads.metric_series_upsert, "metric_readings", "reported_at"),
        (loads.load_action_lines, "action_lines", "received_at"),
        (loads.daily_metrics_upsert, "feed_actions", "loaded_at"),
    ],
)
def test_incremental_run_ingests_only_new_rows(
    spark, damaged_data, tmp_path, job, table, clock
):
    rows = read_arrow(damaged_data, table)
    is_early = pc.field(clock) < datetime(2024, 1, 3, 12)
    for batch in (rows.filter(is_early), rows.filter(~is_early)):
        add_file(tmp_path, table, batch)
        result = job(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert_same_table(result, run_duckdb_sql(damaged_data, REFERENCE_SQL[job]))


@pytest.mark.parametrize(
    "job, table, clock",
    [
        (loads.user_day_upsert, "feed_actions", "loaded_at"),
        (loads.metric_series_upsert, "metric_readings", "reported_at"),
        (loads.daily_metrics_upsert, "feed_actions", "loaded_at"),
        (loads.merge_action_lines, "feed_actions", "loaded_at"),
    ],
)
def test_partial_and_late_arriving_loads_match_single_run(
    spark, damaged_data, tmp_path, job, table, clock
):
    rows = read_arrow(damaged_data, table)
    output_dir = tmp_path / "out"
    is_old = pc.field(clock) < datetime(2024, 1, 2)
    is_new = pc.field(clock) > datetime(2024, 1, 28)
    middle_rows = rows.filter(~is_old & ~is_new)
    add_file(tmp_path, "action_lines", read_arrow(damaged_data, "action_lines"))
    add_file(tmp_path, table, middle_rows[: len(middle_rows) // 2])
    job(spark, str(tmp_path), output=str(output_dir))
    for batch in (
        middle_rows[len(middle_rows) // 2 :],
        rows.filter(is_old),
        rows.filter(is_new),
    ):
        add_file(tmp_path, table, batch)
    result = run_with_injected_failures(
        lambda: job(spark, str(tmp_path), output=str(output_dir)), stops=4
    )
    assert_same_table(result, run_duckdb_sql(damaged_data, REFERENCE_SQL[job]))
    assert_quarantines(spark, output_dir, damaged_data)


def test_changed_load_is_rejected_when_source_has_lost_rows(spark, tmp_path):
    early, late = (
        (1, 1, "view", "2024-01-01", 2, time)
        for time in ("2024-01-01 10:00", "2024-01-01 11:00")
    )
    loads.user_day_upsert(
        spark,
        write_data_folder(tmp_path / "a", feed_actions=[early, late]),
        1,
        str(tmp_path / "out"),
    )
    with pytest.raises(ValueError, match="lost earlier rows"):
        loads.user_day_upsert(
            spark,
            write_data_folder(tmp_path / "b", feed_actions=[late, late]),
            1,
            str(tmp_path / "out"),
        )


def test_user_days_track_applied_batches_and_match_event_log_metrics(
    spark, tiny_data, tmp_path
):
    loads.user_day_upsert(spark, tiny_data, batches=4, output=str(tmp_path))
    store = UserDays(spark, str(tmp_path))
    assert len(store.table.applied_batches()) == 4
    assert (
        get_high_water_mark(store.table)
        == pc.max(read_arrow(tiny_data, "feed_actions")["loaded_at"]).as_py()
    )
    assert (tmp_path / "user_days" / "day=2024-01-12").is_dir()

    assert_same_table(
        store.user_ctr(SPLIT_WEEK, TESTED_GROUPS),
        run_duckdb_sql(tiny_data, splits_sql.USER_CTR),
    )
    expected_df = compute_daily_metrics_by_group(
        read_events(spark, tiny_data).dropna(subset="user_id"), SPLIT_WEEK
    )
    assert_same_table(store.group_days(SPLIT_WEEK), expected_df.drop("mean_user_ctr"))


def test_late_event_backdates_post_and_deletes_stale_day(spark, tmp_path):
    table = DailyMetrics(spark, str(tmp_path))

    def upsert_and_read(batch_id: str, *events):
        table.upsert(
            batch_id,
            make_df(
                spark,
                "feed_actions",
                [(user, post, "view", day) for user, post, day in events],
            ),
        )
        return table.read().selectExpr(
            "day(day)", "dau", "views", "new_posts", "change"
        )

    initial_df = upsert_and_read(
        "a", (1, 10, "2024-01-01"), (1, 11, "2024-01-02"), (1, 12, "2024-01-03")
    )
    assert_rows(initial_df, [(day, 1, 1, 1, "inserted") for day in (1, 2, 3)])
    for _ in range(2):
        assert_rows(
            upsert_and_read("b", (1, 11, "2024-01-01")),
            [(1, 1, 2, 2, "updated"), (3, 1, 1, 1, "unchanged")],
        )
    reinserted_df = upsert_and_read("c", (2, 13, "2024-01-02"))
    assert_rows(
        reinserted_df,
        [
            (1, 1, 2, 2, "unchanged"),
            (2, 2, 2, 1, "inserted"),
            (3, 1, 1, 1, "unchanged"),
        ],
    )


@pytest.mark.parametrize("year, change", [(2030, "unchanged"), (2000, "inserted")])
def test_upsert_handles_empty_increment_or_empty_initial_table(
    spark, tiny_data, year, change
):
    result = loads.daily_metrics_upsert(
        spark, tiny_data, first_stored_at=datetime(year, 1, 1)
    )
    assert_same_table(
        result,
        run_duckdb_sql(
            tiny_data,
            f"SELECT *, '{change}' AS change FROM ({metrics_sql.DAILY_METRICS})",
        ),
    )


def test_stale_and_invalid_readings_do_not_overwrite_values(spark, tmp_path):
    table = SeriesValues(spark, str(tmp_path))
    old = [
        (1, "visits", "2024-01-01", 9.0, "2024-01-02"),
        (1, "visits", "2024-01-01", None, "2024-01-02"),
    ]
    new = [
        (1, "visits", "2024-01-01", value, "2024-01-03")
        for value in (4.0, 5.0, float("inf"))
    ]
    for batch_id, readings in {
        "old": old,
        "new": new,
        "old once more": old,
        "nothing": [],
    }.items():
        table.upsert(batch_id, make_df(spark, "metric_readings", readings))
    assert_rows(
        table.read(), [(1, "visits", date(2024, 1, 1), 5.0, datetime(2024, 1, 3))]
    )
    assert table.quarantine.read().count() == 2


def test_partial_backfill_overwrites_only_requested_days(spark, tmp_path):
    def backfill(name: str, views_by_day: dict[int, int], period: Period | None):
        events = [
            (1, day, "view", datetime(2024, 1, day))
            for day, views in views_by_day.items()
            for _ in range(views)
        ]
        add_file(
            tmp_path / name, "feed_actions", make_arrow_table("feed_actions", events)
        )
        return loads.daily_metrics_backfill(
            spark, str(tmp_path / name), period, str(tmp_path / "out")
        )

    backfill("first", {1: 1, 2: 1, 3: 1, 4: 1}, None)
    result = backfill("second", {1: 5, 2: 5, 4: 5}, Period("2024-01-02", "2024-01-03"))
    assert_rows(
        result.selectExpr("day(day)", "views", "total_posts"),
        [(1, 1, 1), (2, 5, 2), (4, 1, 4)],
    )


def test_output_dir_cannot_be_reused_with_different_job_or_parameters(
    spark, empty_data, tmp_path
):
    loads.daily_metrics_upsert(spark, empty_data, output=str(tmp_path))
    with pytest.raises(FileExistsError, match="2023-12-29..2024-02-01"):
        loads.daily_metrics_upsert(spark, empty_data, SPLIT_WEEK, output=str(tmp_path))
    with pytest.raises(FileExistsError, match="daily_metrics_upsert"):
        loads.user_day_upsert(spark, empty_data, output=str(tmp_path))


def test_extract_overwrites_previous_output(spark, tiny_data, tmp_path):
    for groups in ([2, 3], [1, 3]):
        extract_df = loads.event_log_extract(
            spark, tiny_data, groups=groups, output=str(tmp_path)
        )
        assert_rows(
            extract_df.select("exp_group").distinct(), [(group,) for group in groups]
        )
        assert sorted(path.name for path in tmp_path.glob("event_extract/exp*")) == [
            f"exp_group={g}" for g in groups
        ]


def test_finalized_requests_are_not_reprocessed(spark, tiny_data, tmp_path):
    requests = read_arrow(tiny_data, "impact_requests")
    output_dir = tmp_path / "out"
    add_file(tmp_path, "metric_readings", read_arrow(tiny_data, "metric_readings"))
    add_file(tmp_path, "impact_requests", requests[:8])
    impact.impact_request_batch(spark, str(tmp_path), output=str(output_dir))
    initial_files = set(output_dir.glob("request_results/final=1/*.parquet"))

    add_file(tmp_path, "impact_requests", requests[8:])
    result = run_with_injected_failures(
        lambda: impact.impact_request_batch(
            spark, str(tmp_path), output=str(output_dir)
        )
    )
    assert_same_table(result, impact.impact_request_batch(spark, tiny_data))
    assert initial_files and initial_files < set(
        output_dir.glob("request_results/final=1/*.parquet")
    )


def test_pending_request_is_retried_until_readings_arrive(spark, tmp_path):
    readings = make_readings(1, "2024-01-01", [3, 5, 4, 9])
    write_data_folder(
        tmp_path,
        impact_requests=[
            (7, 1, "visits", "2024-01-01", "2024-01-03", "2024-01-04", "2024-01-05")
        ],
    )
    readings_by_status = {
        "no_series": [],
        "short": readings[:2],
        "no_post": readings[2:3],
        "ok": readings[3:],
    }
    for status, new_readings in readings_by_status.items():
        data_dir = write_data_folder(tmp_path, metric_readings=new_readings)
        result = impact.impact_request_batch(spark, data_dir, output=f"{data_dir}/out")
        assert_rows(result.select("request_id", "status"), [(7, status)])
