"""Tests for schema validation, time zone handling, export line parsing and ad hoc SQL reports."""

from datetime import date, datetime

import pytest
from pyspark.errors import ParseException

from liftlab.operators.metrics.daily import daily_metrics
from liftlab.plans import loads, metrics, metrics_sql, streams
from liftlab.sources.event_log import event_log
from liftlab.sources.export_lines import parse_lines
from liftlab.sources.feed import read_events
from liftlab.sources.schemas import EVENT_COLUMNS, SchemaError
from tests.support import (
    assert_rows,
    assert_same_table,
    make_df,
    run_duckdb_sql,
    settings,
)

NOON = "2024-02-29 12:00:00"

# Synthetic valid and malformed lines, mapped to their parsed values or error status. "|" represents a tab.
LINES = {
    f"1|2|view|{NOON}|3": (1, 2, "view", datetime(2024, 2, 29, 12), 3),
    rf"\N|\N|\N|{NOON}|\N": (None, None, None, datetime(2024, 2, 29, 12), None),
    f'-9223372036854775808|007| "Like"|{NOON}|-0': (
        -(2**63),
        7,
        ' "Like"',
        datetime(2024, 2, 29, 12),
        0,
    ),
    f"{'0' * 40}1|2||0001-01-01 00:00:00|2147483647": (
        1,
        2,
        "",
        datetime.min,
        2**31 - 1,
    ),
    "1|2|view|2024-03-10 02:30:00|3": (1, 2, "view", datetime(2024, 3, 10, 2, 30), 3),
    None: "bad_shape",
    "": "bad_shape",
    f"1,2,view,{NOON},3": "bad_shape",
    f"1|2|view|{NOON}|3|": "bad_shape",
    "user_id|post_id|action|time|exp_group": "bad_number",
    f"9223372036854775808|2|view|{NOON}|3": "bad_number",
    f"1|2|view|{NOON}|2147483648": "bad_number",
    f"1|2|view|{NOON}|3\n": "bad_number",
    **{
        f"{number}|2|view|{NOON}|3": "bad_number"
        for number in ("", " 1", "+1", "1.0", "1e3", "-", "١", r"\n")
    },
    **{
        f"1|2|view|{time}|3": "bad_time"
        for time in (r"\N", "", f"{NOON}.5", f"{NOON} ", NOON.replace(" ", "T"))
    },
    **{
        f"1|2|view|{time}|3": "bad_time"
        for time in ("2023-02-29 12:00:00", "2024-01-01 24:00:00")
    },
}


def test_lines_are_parsed_strictly(spark):
    raw_lines = [line and line.replace("|", "\t") for line in LINES]
    lines_df = make_df(
        spark,
        "action_lines",
        [(n, "a.tsv", NOON, line) for n, line in enumerate(raw_lines)],
    )
    expected = [
        (n, result, *[None] * 5) if isinstance(result, str) else (n, "ok", *result)
        for n, result in enumerate(LINES.values())
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_rows(
            parse_lines(lines_df).select("line_id", "status", *EVENT_COLUMNS), expected
        )


def test_all_schema_errors_are_reported_before_writing(spark, tiny_data, tmp_path):
    invalid_df = read_events(spark, tiny_data).selectExpr(
        "string(user_id)", "action", "time", "exp_group"
    )
    invalid_df.write.parquet(str(tmp_path / "feed_actions.parquet"))
    for job in (loads.event_log_extract, streams.stream_user_ctr):
        with pytest.raises(
            SchemaError, match="user_id is string instead of bigint; post_id is missing"
        ):
            job(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    with pytest.raises(SchemaError):
        daily_metrics(invalid_df)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "feed_actions.parquet").mkdir()
    assert streams.stream_daily_metrics(spark, str(tmp_path)).isEmpty()


def test_timestamps_are_converted_to_requested_time_zone(spark):
    events = make_df(spark, "feed_actions", [(1, 1, "view")]).drop("time")
    events = events.selectExpr("*", "TIMESTAMP '2024-01-01 22:30:00Z' AS time")
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_rows(
            event_log(events)["time", "day"],
            [(datetime(2024, 1, 1, 22, 30), date(2024, 1, 1))],
        )
        assert_rows(
            event_log(events, "Asia/Tokyo")["time", "day"],
            [(datetime(2024, 1, 2, 7, 30), date(2024, 1, 2))],
        )


def test_sql_report_accepts_keyword_as_database_name(spark, tiny_data):
    spark.sql("CREATE DATABASE IF NOT EXISTS `select`")
    spark.catalog.createTable(
        "`select`.feed_actions", f"{tiny_data}/feed_actions.parquet"
    )
    report = metrics.sql_report(spark, "", database="select")
    assert_same_table(report, run_duckdb_sql(tiny_data, metrics_sql.ACTIONS_BY_GROUP))


def test_sql_report_preserves_literal_braces_and_allows_trailing_comment_or_semicolon(
    spark, tiny_data
):
    query = "WITH e AS (SELECT * FROM {db}.feed_actions) SELECT DISTINCT '{x}' AS s, :first_day AS d FROM e"
    for suffix in (" -- done", ";\n"):
        assert_rows(
            metrics.sql_report(spark, tiny_data, query + suffix),
            [("{x}", date(2023, 12, 29))],
        )


def test_sql_report_queries_raw_table(spark, tiny_data):
    load_day_query = "SELECT date(loaded_at) AS day, count(*) AS n FROM {db}.feed_actions GROUP BY day"
    for query in ("SELECT * FROM {db}.feed_actions", load_day_query):
        assert_same_table(
            metrics.sql_report(spark, tiny_data, query),
            run_duckdb_sql(tiny_data, query.replace("{db}.", "")),
        )


def test_sql_report_rejects_write_statements(spark, tiny_data):
    with pytest.raises(ParseException):
        metrics.sql_report(
            spark,
            tiny_data,
            "INSERT INTO {db}.feed_actions SELECT * FROM {db}.feed_actions",
        )
