"""Tests for sessionization and like-to-view attribution, including hand-computed cases and single-user skew."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from liftlab.operators import as_of
from liftlab.operators.metrics.attribution import (
    attributed_likes,
    compute_daily_conversion,
)
from liftlab.operators.metrics.sessions import compute_daily_session_stats, sessionize
from liftlab.plans import metrics, metrics_sql
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_rows,
    assert_same_table,
    write_data_folder,
    make_df,
    plans_of_checkpoints_and_writes,
    run_duckdb_sql,
    settings,
)

parse_timestamp = datetime.fromisoformat


def test_sessions_match_hand_computed_values(spark):
    events = [
        (1, 1, "view", "2024-03-09 23:50"),
        (1, 1, "like", "2024-03-10 00:20"),
        (1, 1, "like", "2024-03-10 00:20"),
        (1, 2, "share", "2024-03-10 00:50:00.000001"),
        (2, 1, "view", "2024-03-10 01:45"),
        (2, 1, "view", "2024-03-10 02:10:00.5"),
        (2, 1, "view", "2024-03-10 03:05"),
        (3, 1, "view", "1969-12-31 23:59:59.5"),
        (3, 1, "view", "1970-01-01 00:29:59.9"),
        (None, 1, "view", "2024-03-10 05:00"),
        (4, 1, "view", None),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_rows(
            compute_daily_session_stats(
                sessionize(make_df(spark, "feed_actions", events))
            ),
            [
                (date(1969, 12, 31), 1, 1, 0, 1, 0, 1.0, 0.0, 0.0),
                (date(1970, 1, 1), 1, 1, 0, 1, 0, 1.0, 0.0, 0.0),
                (date(2024, 3, 9), 1, 1, 2, 1, 1, 1.0, 1800.0, 1800.0),
                (date(2024, 3, 10), 3, 2, 0, 3, 0, 1.0, 1500.5 / 3, 0.0),
            ],
        )
    assert (
        sessionize(make_df(spark, "feed_actions", events), gap_seconds=3600).count()
        == 3
    )


def test_attribution_matches_hand_computed_values(spark):
    events = [
        (1, 1, "like", "2024-01-01 09:00"),
        (1, 1, "view", "2024-01-01 10:00"),
        (1, 1, "view", "2024-01-01 10:05"),
        (1, 1, "view", "2024-01-01 10:05"),
        (1, 1, "like", "2024-01-01 10:05:02.5"),
        (1, 1, "like", "2024-01-09 08:00"),
        (1, 1, "view", "2024-01-09 08:01"),
        (1, 2, "view", "2024-01-01 11:00"),
        (1, 2, "like", "2024-01-01 11:00"),
        (2, 1, "like", "2024-01-02 12:00"),
        (2, 1, "like", "2024-01-02 12:00"),
        (2, 1, "View", "2024-01-02 11:00"),
        (2, None, "view", "2024-01-03 11:00"),
    ]
    events = make_df(spark, "feed_actions", events)
    likes = attributed_likes(events)
    expected_view_times = [
        None,
        parse_timestamp("2024-01-01 10:05"),
        parse_timestamp("2024-01-01 11:00"),
        None,
        parse_timestamp("2024-01-01 10:05"),
    ]
    assert [
        row.view_time for row in likes.orderBy("time").collect()
    ] == expected_view_times
    expected = [
        (1, 3, 3, 1, 2, 2 / 3, 1.25),
        (2, 0, 1, 1, 0, None, None),
        (9, 1, 1, 0, 0, 0.0, None),
    ]
    assert_rows(
        compute_daily_conversion(events, likes),
        [(date(2024, 1, day), *values) for day, *values in expected],
    )


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"])
def test_attributes_likes_to_views_in_earlier_hours_with_nulls_and_duplicates(
    spark, tmp_path, limits
):
    events = [
        (1, 1, "view", "2024-01-01 08:10"),
        (1, 1, "view", "2024-01-01 09:10"),
        (1, 1, "like", "2024-01-01 09:20"),
        (1, 1, "like", "2024-01-02 11:00"),
        (1, 1, "view", "2024-01-02 11:30"),
        (1, 1, "like", "2024-01-02 12:00"),
        (1, 1, "like", "2024-01-03 12:00"),
        (1, 2, "like", "2024-01-01 09:00"),
        (1, 2, "like", "2024-01-01 10:00"),
        (1, 2, "view", "2024-01-04 10:00"),
        (None, 1, "view", "2024-01-02 10:00"),
        (None, 1, "like", "2024-01-02 10:30"),
        (1, None, "like", "2024-01-02 10:30"),
        (1, 1, None, "2024-01-02 10:30"),
        (1, 1, "view", None),
    ]
    data = write_data_folder(
        tmp_path, feed_actions=[(*event, 0, "2024-02-01 00:00") for event in events * 2]
    )
    with settings(spark, limits):
        daily_conversion = metrics.like_attribution(
            spark, data, output=str(tmp_path / "out")
        )
    likes = spark.read.parquet(str(tmp_path / "out" / "attributed_likes"))
    assert_same_table(likes, run_duckdb_sql(data, metrics_sql.ATTRIBUTED_LIKES))
    assert_same_table(
        daily_conversion, run_duckdb_sql(data, metrics_sql.DAILY_CONVERSION)
    )


def test_attribution_checkpoints_only_required_rows(spark):
    events = spark.range(0, 600, 1, 2).selectExpr(
        *(
            "id % 3 AS user_id",
            "0L AS post_id",
            "if(id < 597, 'view', 'like') AS action",
            "0 AS exp_group",
        ),
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS time",
    )
    with patch.object(as_of, "checkpoint", wraps=as_of.checkpoint) as checkpoint_spy:
        likes = attributed_likes(events)
    assert (
        sum(call.args[0].count() for call in checkpoint_spy.call_args_list)
        == likes.count()
        == 3
    )
    with plans_of_checkpoints_and_writes() as plans:
        compute_daily_conversion(events, likes)
    assert len(plans) == 1


def test_detail_tables_match_reference_sql(spark, damaged_data, tmp_path):
    for job, table, query in (
        (metrics.session_metrics, "sessions", metrics_sql.SESSIONS),
        (metrics.like_attribution, "attributed_likes", metrics_sql.ATTRIBUTED_LIKES),
    ):
        job(spark, damaged_data, output=str(tmp_path / table))
        assert_same_table(
            spark.read.parquet(str(tmp_path / table / table)),
            run_duckdb_sql(damaged_data, query),
        )


def test_handles_log_skewed_to_single_user_and_post(spark):
    events = spark.range(0, 400_000, 1, 4).selectExpr(
        *(
            "0L AS user_id",
            "0L AS post_id",
            "if(id % 8000 = 0, 'view', 'like') AS action",
            "0 AS exp_group",
        ),
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS time",
    )
    assert_rows(
        sessionize(events)["seconds", "likes", "views"], [(399_999.0, 399_950, 50)]
    )
    assert_rows(
        attributed_likes(events)
        .groupBy("view_time")
        .count()
        .select("count")
        .distinct(),
        [(7999,)],
    )
