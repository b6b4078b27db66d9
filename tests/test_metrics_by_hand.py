"""Tests for the audience and audit jobs on small inputs with hand-computed expected values."""

from datetime import date, datetime

import pytest

from liftlab.plans import metrics
from tests.support import assert_rows, write_data_folder

# Synthetic events: (user, post, action, day of January 2024). The 5th, 12th and 19th are Fridays.
EVENTS = [
    (1, 10, "share", 4),
    (1, 10, "view", 11),
    (1, 10, "view", 11),
    (2, 11, "view", 11),
    (2, 11, "like", 11),
    (None, 12, "view", 11),
    (2, 11, "view", 13),
    (2, 13, "like", 13),
    (2, None, "view", 14),
    (3, 13, "view", 14),
    (1, 14, "view", 19),
    (3, 14, "like", 20),
    (4, 14, "view", 20),
]


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("feed"),
        feed_actions=[
            (*event, datetime(2024, 1, day, 23, 59), 0, "2024-02-01")
            for *event, day in EVENTS
        ],
        feed_users=[(1, "phone", "Ashby"), (2, "phone", "Ashby"), (3, "phone", None)],
        study_periods=[
            ("middle", "2024-01-11", "2024-01-13"),
            ("open", "2024-01-13"),
            ("reversed", "2024-01-14", "2024-01-11"),
        ],
    )


def test_period_metrics(spark, feed):
    expected = [
        ("middle", 2, 2, 2, 5, 0.4, 3),
        ("open", 4, 4, 2, 5, 0.4, 2),
        ("reversed", 0, 0, 0, 0, None, 0),
    ]
    assert_rows(metrics.period_metrics(spark, feed), expected)


def test_cohort_retention(spark, feed):
    weeks_active = {
        date(2023, 12, 29): (0, 1, 3),
        january(5): (0, 1),
        january(12): (0, 1),
        january(19): (0,),
    }
    expected = [
        (cohort, offset, 1, 1, 100)
        for cohort, offsets in weeks_active.items()
        for offset in offsets
    ]
    assert_rows(metrics.cohort_retention(spark, feed), expected)


def test_user_is_retained_after_seven_days_and_reactivated_after_eight(spark, feed):
    counts_by_day = {
        4: (1, 1, 0, 0, 1),
        11: (2, 1, 1, 0, 2),
        13: (1, 0, 1, 0, 2),
        14: (2, 1, 1, 0, 3),
        19: (1, 0, 0, 1, 3),
    }
    expected = [
        (january(day), *counts)
        for day, counts in {**counts_by_day, 20: (2, 1, 1, 0, 4)}.items()
    ]
    assert_rows(metrics.new_and_returning_users(spark, feed), expected)


def test_user_campaign_response(spark, feed):
    expected = [
        ("likes", january(12), 2, 0.5, 0.5, 0, 0, 0),
        ("likes", january(19), 2, 0.5, 0, 0, 1, -0.5),
        ("likes", january(26), 2, 0.5, 0, 0, 1, -0.5),
        ("views", january(12), 2, 1.5, 1, 1, 1, -0.5),
        ("views", january(19), 2, 1.5, 0.5, 0, 2, -1),
        ("views", january(26), 2, 1.5, 0, 0, 2, -1.5),
    ]
    assert_rows(metrics.user_campaign_response(spark, feed), expected)


def test_top_posts_break_ties_by_id(spark, feed):
    expected = [
        (january(11), 1, 10, 0, 2, 0, 50, 7),
        (january(11), 2, 11, 1, 1, 1, 25, 0),
        (january(13), 1, 11, 0, 1, 0, 100, 2),
        (january(14), 1, 13, 0, 1, 0, 100, 1),
    ]
    assert_rows(metrics.campaign_top_posts(spark, feed, count=2), expected)


def test_dau_drop_breakdown(spark, feed):
    expected = [
        ("phone", "Ashby", 0, 3 / 7, 3 / 7, 100),
        ("phone", "unknown", 1, 1 / 7, -6 / 7, -600),
        ("unknown", "unknown", 1, 0, -1, None),
    ]
    assert_rows(metrics.dau_drop_breakdown(spark, feed), expected)


def test_audit_counts_duplicates_on_their_load_date(spark, tmp_path):
    view = (1, 10, "view", "2024-01-01 23:59", 2)
    null_event = (None,) * 5
    loads = {
        "2024-01-01 23:59": [view, view, null_event],
        "2024-01-02": [view, null_event, (1, 10, "View", "2024-01-02", 2)],
    }
    data_dir = write_data_folder(
        tmp_path,
        feed_actions=[
            (*event, loaded_at)
            for loaded_at, events in loads.items()
            for event in events
        ],
    )
    expected = [
        (january(1), 3, 1, 1, 1, 1, 1, 0, 0, 1),
        (january(2), 3, 1, 1, 1, 1, 1, 1, 1, 2),
    ]
    assert_rows(metrics.event_log_audit(spark, data_dir), expected)
