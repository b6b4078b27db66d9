"""Test the experiment jobs on small synthetic datasets against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from liftlab.operators.experiments.heterogeneity import with_holm_correction
from liftlab.operators.experiments.outcomes import run_sequential_tests
from liftlab.operators.experiments.resampling import ResamplingConfig
from liftlab.plans import experiments, splits
from tests.support import (
    assert_rows,
    assert_same_table,
    index_by_key,
    write_data_folder,
)

NOON = datetime(2024, 1, 10, 12)
MORNING = datetime(2024, 1, 10)


def make_user_events(
    user_id: int, time: object, views: int = 0, likes: int = 0, group: int = 0
) -> list[tuple]:
    return [
        (user_id, 1, action, time, group, time)
        for action in ["view"] * views + ["like"] * likes
    ]


def chi_square_p_value_df1(chi2: float) -> float:
    return math.erfc(math.sqrt(chi2 / 2))


def student_t_p_value_df2(t: float) -> float:
    return 1 - abs(t) / math.sqrt(2 + t * t)


@pytest.fixture(scope="module")
def run(tmp_path_factory):
    """Data folder in which experiment 1 runs for two days, user 2 is in both arms, and user 4 has likes but no views."""
    assignments = [
        (1, "control", NOON),
        (1, "control", "2024-01-11"),
        (2, "control", MORNING),
        (2, "test", "2024-01-11"),
    ]
    assignments += [
        (3, "test", MORNING),
        (4, "test", MORNING),
        (5, "Test", MORNING),
        (6, "control", "2024-02-01"),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("run"),
        experiments=[
            (1, "2024-01-10", "2024-01-11", 0.25),
            (2, "2024-03-01", None, None),
        ],
        assignments=[(1, *assignment) for assignment in assignments]
        + [(9, 1, "test", MORNING)],
        feed_actions=[
            *make_user_events(1, "2024-01-10 11:59:59.999999", views=5, likes=5),
            *make_user_events(1, NOON, views=2, likes=1),
            *make_user_events(1, "2024-01-12", views=9),
            *make_user_events(2, "2024-01-10 08:00", views=2),
            *make_user_events(2, "2024-01-11 23:59:59", views=2, likes=1),
            *make_user_events(3, "2024-01-10 09:00", views=4, likes=3),
            *make_user_events(4, "2024-01-11 09:00", likes=2),
            *make_user_events(5, NOON, views=7),
            *make_user_events(1, "2024-01-02 23:59:59", views=9),
            *make_user_events(1, "2024-01-03", views=4, likes=1),
            *make_user_events(2, "2024-01-09 23:59:59", views=1, likes=1),
        ],
    )


def test_user_metrics(spark, run):
    expected = [
        (1, "control", 1, NOON, 1, 2, 0.5),
        (1, "control", 2, MORNING, 1, 4, 0.25),
        (1, "control", 6, datetime(2024, 2, 1), 0, 0, None),
        (1, "test", 2, datetime(2024, 1, 11), 1, 2, 0.5),
        (1, "test", 3, MORNING, 3, 4, 0.75),
        (1, "test", 4, MORNING, 2, 0, None),
    ]
    assert_rows(experiments.experiment_user_metrics(spark, run), expected)


def test_scorecard(spark, run):
    result = index_by_key(
        experiments.experiment_scorecard(spark, run), "experiment_id", "metric"
    )
    t = math.sqrt(2)
    assert result[1, "ctr"][2:] == approx(
        (2, 2, 0.375, 0.625, 200 / 3, t, 2, student_t_p_value_df2(t), False)
    )
    assert result[1, "views"][2:] == approx((3, 3, 2, 2, 0, 0, 4, 1, False))
    assert result[1, "likes"][2:9] == approx((3, 3, 2 / 3, 2, 200, 2, 3.2))
    assert result[2, "ctr"][2:] == (0, 0, *[None] * 6, False)


def test_pooled_ctr_includes_likes_from_users_without_views(spark, run):
    # The linearised values are 1/3 +/- 1/9 in control, and 1/2, 1/2 and 2 in test.
    squared_se = 1 / 81, 1 / 4
    t = (2 / 3) / math.sqrt(sum(squared_se))
    dof = sum(squared_se) ** 2 / (squared_se[0] ** 2 + squared_se[1] ** 2 / 2)
    assert_rows(
        experiments.experiment_pooled_ctr(spark, run).drop("p_value"),
        [(1, 2, 3, 2 / 6, 6 / 6, t, dof)],
    )


def test_pooled_ctr_matches_aggregated_user_metrics(spark, sample_data):
    user_metrics = experiments.experiment_user_metrics(spark, sample_data)
    totals = user_metrics.groupBy("experiment_id", "arm").sum("likes", "views")
    result = index_by_key(
        experiments.experiment_pooled_ctr(spark, sample_data), "experiment_id"
    )
    for experiment_id, arm, likes, views in totals.collect():
        assert not views or result[experiment_id][f"ctr_{arm}"] == approx(likes / views)


def test_holm_correction_steps_down_per_family_and_adjusts_ties_equally(spark):
    expected = [
        (1, 0.01, 0.05),
        (1, 0.02, 0.08),
        (1, 0.02, 0.08),
        (1, 0.03, 0.08),
        (1, 0.5, 0.5),
        (1, None, None),
    ]
    expected += [(2, 0.6, 1.0), (2, 0.7, 1.0), (3, None, None)]
    p_values_df = spark.createDataFrame(
        [row[:2] for row in expected], "family int, p_value double"
    )
    assert_rows(with_holm_correction(p_values_df, ["family"]), expected)


def test_segment_effects_detect_opposite_effects_across_platforms(spark, tmp_path):
    likes = {"phone": (1, 2, 19, 20), "tablet": (10, 11, 6, 7), None: (5,)}
    arms = ["control", "control", "test", "test"]
    users = list(
        enumerate(
            (platform, *arm_likes)
            for platform, counts in likes.items()
            for arm_likes in zip(arms, counts)
        )
    )
    data_dir = write_data_folder(
        tmp_path,
        experiments=[(1, "2024-01-10")],
        assignments=[(1, user, arm, MORNING) for user, (_, arm, _) in users]
        + [(1, 99, "test", MORNING)],
        feed_users=[(user, platform) for user, (platform, _, _) in users if platform],
        feed_actions=[
            row
            for user, (_, _, count) in users
            for row in make_user_events(user, NOON, views=20, likes=count)
        ],
    )
    # Bonferroni would double both p-values and miss the negative tablet effect. Holm doubles only the smaller one.
    t_phone = 18 * math.sqrt(2)
    t_tablet = -4 * math.sqrt(2)
    expected = [
        (
            "phone",
            2,
            2,
            0.075,
            0.975,
            1200,
            t_phone,
            2,
            student_t_p_value_df2(t_phone),
            2 * student_t_p_value_df2(t_phone),
            True,
        ),
        (
            "tablet",
            2,
            2,
            0.525,
            0.325,
            -800 / 21,
            t_tablet,
            2,
            student_t_p_value_df2(t_tablet),
            student_t_p_value_df2(t_tablet),
            True,
        ),
        ("unknown", 1, 0, 0.25, *[None] * 6, False),
    ]
    result = experiments.experiment_segment_effects(spark, data_dir, ["platform"])
    assert_rows(result, [(1, "platform", *row) for row in expected])


def test_novelty_check_measures_decay_from_each_users_first_day(spark, tmp_path):
    # User 1 is assigned before the experiment starts, user 4 five days into it, and user 5 never returns.
    assignments = [
        (1, "control", "2024-01-01"),
        (2, "control", MORNING),
        (3, "test", NOON),
        (4, "test", "2024-01-15 23:00"),
    ]
    visits = [
        (1, "12 23:59", 2),
        (1, "13", 1),
        (2, "10", 2),
        (2, "20", 3),
        (3, "11", 10),
        (3, "13", 1),
    ]
    visits += [(4, "14", 0), (4, "17", 10), (4, "18", 3), (5, "10", 0)]
    data_dir = write_data_folder(
        tmp_path,
        experiments=[(1, "2024-01-10"), (2, "2024-01-10")],
        assignments=[
            (1, *assignment) for assignment in (*assignments, (5, "test", MORNING))
        ],
        feed_actions=[
            row
            for user, day, likes in visits
            for row in make_user_events(user, f"2024-01-{day}", 10, likes)
        ],
    )
    result = experiments.experiment_novelty_check(spark, data_dir)
    t = -4 * math.sqrt(2)
    assert_rows(result, [(1, 2, 2, 0.8, 0, t, 2, student_t_p_value_df2(t), True)])


def test_daily_progress(spark, run):
    first_day = (1, date(2024, 1, 10), 2, 1, 0.25, 0.75, None, None, None)
    second_day = (
        1,
        date(2024, 1, 11),
        2,
        2,
        0.375,
        0.625,
        math.sqrt(2),
        2,
        student_t_p_value_df2(math.sqrt(2)),
    )
    assert_rows(
        experiments.experiment_daily_progress(spark, run), [first_day, second_day]
    )


def test_sequential_p_value_is_non_increasing(spark):
    t_statistics = [None, 0.0, 3.0, -4.0, 1.0]
    daily_rows = [
        (1, date(2024, 1, day), 200, 200, 0.5, 0.25, t, 398.0)
        for day, t in enumerate(t_statistics, 1)
    ]
    base_schema = "experiment_id long, day date, n_control long, n_test long, mean_control double, mean_test double"
    result = (
        run_sequential_tests(
            spark.createDataFrame(daily_rows, f"{base_schema}, t double, df double")
        )
        .orderBy("day")
        .collect()
    )
    min_p_value = math.sqrt(2) * (406 / 414) ** 199.5
    assert (result[0].log_ratio, result[2].log_ratio) == (None, approx(1.871485))
    assert [row.sequential_p for row in result] == approx(
        [1, 1, math.exp(-1.871485), min_p_value, min_p_value]
    )
    assert [row.can_stop for row in result] == [False, False, False, True, True]


def test_balance(spark, run):
    expected = [
        (1, 3, 3, 1, 50.0, 2.0, chi_square_p_value_df1(2), False),
        (2, 0, 0, 0, None, None, None, None),
    ]
    assert_rows(experiments.experiment_balance(spark, run), expected)


def test_detectable_lift(spark, run):
    result = index_by_key(
        experiments.experiment_detectable_lift(spark, run), "experiment_id", "metric"
    )
    baselines = {"likes": (5, 0.4, 0.3), "views": (5, 1, 3), "ctr": (2, 0.625, 9 / 32)}
    for metric, (user_count, mean, variance) in baselines.items():
        effect = 2.801585 * math.sqrt(variance / (user_count * 3 / 16))
        assert result[1, metric][2:] == approx(
            (user_count, mean, math.sqrt(variance), effect, 100 * effect / mean)
        )
        assert result[2, metric][2:] == (0, None, None, None, None)


def test_overlap(spark, tmp_path):
    arm_pairs = (
        [("control", "control")] * 3 + [("test", "control")] + [("test", "test")] * 2
    )
    assignments = [
        (experiment_id, user, arm, NOON)
        for user, pair in enumerate(arm_pairs)
        for experiment_id, arm in enumerate(pair, 1)
    ]
    in_both_arms = [(1, 9, "control", NOON), (1, 9, "test", NOON), (2, 9, "test", NOON)]
    experiment_rows = [(1, "2024-01-01"), (2, "2024-02-01")]
    data_dir = write_data_folder(
        tmp_path,
        experiments=experiment_rows,
        assignments=assignments + assignments[:1] + in_both_arms,
    )
    assert_rows(
        experiments.experiment_overlap(spark, data_dir),
        [(1, 2, 3, 1, 0, 2, 3.0, chi_square_p_value_df1(3))],
    )


def test_readout_returns_each_verdict_and_writes_supporting_tables(spark, tmp_path):
    # All events fall on one day. Users with even IDs like about 2 of 10 views, and those with odd IDs about 7.
    events = [
        row
        for user in range(400)
        for row in make_user_events(
            user, NOON, views=10, likes=1 + 5 * (user % 2) + user % 3
        )
    ]
    assigners = {
        1: lambda n: n % 2,
        2: lambda n: 1 - n % 2,
        3: lambda n: n // 2 % 2,
        4: lambda n: n % 2,
    }
    assignments = [
        (experiment_id, user, ["control", "test"][assign(user)], MORNING)
        for experiment_id, assign in assigners.items()
        for user in range(400)
    ]
    experiment_rows = [
        (experiment_id, "2024-01-10", None, 0.9 if experiment_id == 4 else 0.5)
        for experiment_id in range(1, 6)
    ]
    data_dir = write_data_folder(
        tmp_path,
        experiments=experiment_rows,
        assignments=assignments,
        feed_actions=events,
    )
    verdicts = experiments.experiment_readout(
        spark, data_dir, ResamplingConfig(iterations=100), output=f"{data_dir}/out"
    )
    day = NOON.date()
    expected = [(1, day, "better"), (2, day, "worse"), (3, None, "undecided")]
    expected += [(4, day, "suspect_split"), (5, None, "no_data")]
    assert_rows(verdicts.select("experiment_id", "stop_day", "verdict"), expected)
    assert_same_table(
        spark.read.parquet(f"{data_dir}/out/balance"),
        experiments.experiment_balance(spark, data_dir),
    )
    assert_same_table(
        spark.read.parquet(f"{data_dir}/out/scorecard"),
        experiments.experiment_scorecard(spark, data_dir),
    )


def test_mann_whitney_counts_ties_as_half(spark, tmp_path):
    likes = {2: [1, 2, 2], 3: [0, 1, 2]}
    events = [
        row
        for group in likes
        for user, count in enumerate(likes[group])
        for row in make_user_events(user, "2023-12-22", 4, count, group)
    ]
    # Group 2 has U = 6.5 out of 9 pairs. With ties of two and three values, U has variance 9 / 12 * (7 - 30 / 30).
    z = (6.5 - 4.5) / math.sqrt(4.5)
    result = splits.rank_ctr_test(
        spark, write_data_folder(tmp_path, feed_actions=events)
    )
    assert_rows(result, [(3, 3, 6.5 / 9, z, chi_square_p_value_df1(z * z))])


def test_weekly_group_tests_adjust_p_values_per_week(spark, tmp_path):
    likes = {0: [0, 1], 1: [3, 4], 2: [0, 1]}
    thursday = "2024-01-11 23:59"
    events = [
        row
        for group in likes
        for user, count in enumerate(likes[group])
        for row in make_user_events(user, thursday, 4, count, group)
    ]
    events += make_user_events(1, "2024-01-12", 1, 1, 0) + make_user_events(
        1, "2024-01-12", 1, 0, 1
    )
    week, t = date(2024, 1, 5), 3 * math.sqrt(2)
    expected = [
        (
            week,
            0,
            1,
            2,
            2,
            0.125,
            0.875,
            -t,
            2,
            student_t_p_value_df2(t),
            3 * student_t_p_value_df2(t),
        ),
        (week, 0, 2, 2, 2, 0.125, 0.125, 0, 2, 1, 1),
        (
            week,
            1,
            2,
            2,
            2,
            0.875,
            0.125,
            t,
            2,
            student_t_p_value_df2(t),
            3 * student_t_p_value_df2(t),
        ),
        (date(2024, 1, 12), 0, 1, 1, 1, 1, 0, None, None, None, None),
    ]
    assert_rows(
        splits.weekly_group_tests(
            spark, write_data_folder(tmp_path, feed_actions=events)
        ),
        expected,
    )


def test_segment_balance(spark, tmp_path):
    events = [
        row
        for user in range(8)
        for row in make_user_events(
            user, "2023-12-28", views=user + 1, group=2 + user // 4
        )
    ]
    profiles = [(user, "phone") for user in (0, 1, 2, 4)] + [(3, None)]
    result = splits.segment_balance(
        spark, write_data_folder(tmp_path, feed_actions=events, feed_users=profiles)
    )
    single_segment_rows = [
        (attribute, 1, None, None, None, None) for attribute in ("channel", "city")
    ]
    assert_rows(
        result,
        [
            *single_segment_rows,
            ("platform", 2, 2.0, 1, chi_square_p_value_df1(2), 50.0),
        ],
    )
