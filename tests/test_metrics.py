"""Tests for metrics, histograms and classical hypothesis tests on small, hand-checkable inputs."""

import itertools
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as trials
from pytest import approx

from liftlab.functions.distributions import (
    chi_square_p_value,
    student_t_critical_value,
    student_t_two_sided_p_value,
)
from liftlab.functions.expressions import literal
from liftlab.functions.ratios import rounded_ratio
from liftlab.operators.experiments.balance import group_balance, find_multi_group_users
from liftlab.operators.experiments.distances import compute_ks_distances
from liftlab.operators.experiments.outcomes import run_cuped_tests
from liftlab.operators.experiments.resampling import significant_pct
from liftlab.operators.experiments.welch import welch_test
from liftlab.operators.metrics.daily import daily_metrics
from liftlab.operators.metrics.histograms import (
    Bins,
    compute_value_counts,
    compute_histogram,
)
from liftlab.operators.metrics.series import compute_correlation_matrix
from liftlab.operators.metrics.users import user_ctr
from liftlab.operators.ordered import quantile_agg, with_running_totals
from liftlab.periods import Period
from tests.support import assert_rows, index_by_key, make_df, make_user_metric_df

EVENTS = [
    (1, 10, "view", "2023-12-21 23:59:59", 2),
    (1, 10, "view", "2023-12-22 00:00:00", 2),
    (1, 11, "view", "2023-12-23 10:00:00", 2),
    (1, 11, "like", "2023-12-23 10:01:00", 2),
    (3, 11, "like", "2023-12-24 09:00:00", 3),
    (3, 11, "View", "2023-12-24 09:00:00", 3),
    (4, 11, "view", "2023-12-24 09:00:00", 1),
    (2, 11, "view", "2023-12-28 23:59:59", 3),
    (1, 12, "view", "2023-12-29 00:00:00", 2),
    (2, 12, "view", "2023-12-29 08:00:00", 3),
    (2, 12, "like", "2023-12-29 08:01:00", 3),
    (2, 10, "view", "2023-12-29 09:00:00", 3),
    (1, 12, "view", "2023-12-30 12:00:00", 2),
    (4, 13, "view", "2023-12-31 12:00:00", 1),
    (5, 14, "share", "2023-12-31 13:00:00", 1),
]


def evaluate_sql_expr(spark, sql_expr: str):
    return spark.sql(f"SELECT {sql_expr}").first()[0]


def test_user_ctr_and_group_balance(spark):
    users_df = user_ctr(
        make_df(spark, "feed_actions", EVENTS),
        Period("2023-12-22", "2023-12-28"),
        [2, 3],
    )
    assert_rows(users_df, [(1, 2, 1, 2, 0.5), (2, 3, 0, 1, 0.0), (3, 3, 1, 0, None)])
    assert_rows(group_balance(users_df), [(2, 1, 100 / 3), (3, 2, 200 / 3)])


def test_daily_metrics_count_first_seen_posts_and_drop_days_without_new_posts(spark):
    events_df = make_df(spark, "feed_actions", EVENTS)
    period = Period("2023-12-29", "2023-12-31")
    expected = [
        (date(2023, 12, 29), 2, 1, 3, 0.333, 0.5, 1.5, 1),
        (date(2023, 12, 30), 1, 0, 1, 0.0, 0.0, 1.0, 0),
        (date(2023, 12, 31), 2, 0, 1, 0.0, 0.0, 0.5, 2),
    ]
    assert_rows(daily_metrics(events_df, period), expected[::2])
    assert_rows(daily_metrics(events_df, period, keep_empty_days=True), expected)


def test_detects_group_switches_within_and_across_minutes(spark):
    assignments = [
        ("10:00:01", 3),
        ("10:00:02", 3),
        ("10:00:02", 2),
        ("10:00:02", 2),
        ("10:01:00", 3),
        ("11:00:00", 2),
    ]
    events = [
        (1, 1, "view", f"2024-01-01 {time}", group) for time, group in assignments
    ] + EVENTS[4:7]
    result = find_multi_group_users(make_df(spark, "feed_actions", events))
    assert_rows(result, [(1, 2, 2, 3, 3, datetime(2024, 1, 1, 10, 0, 2))])


def test_rounded_ratio_matches_numpy_on_ties(spark):
    result = (
        spark.range(2001)
        .selectExpr(rounded_ratio("id", "2000"))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.array_equal(result, np.round(np.arange(2001) / 2000, 3))


@pytest.mark.parametrize(
    "formula, expected",
    [
        (student_t_two_sided_p_value("1", "1"), 0.5),
        (student_t_two_sided_p_value("-2", "2"), 0.183503419),
        (student_t_two_sided_p_value("1.96", "997.3"), 0.050273936),
        (student_t_two_sided_p_value("1e-4", "1e10"), 0.999920212),
        (student_t_two_sided_p_value("NULL", "3"), None),
        (student_t_critical_value("10", 0.05), 2.228138852),
        (chi_square_p_value("3.841458821", "1"), 0.05),
        (chi_square_p_value("0", "7"), 1),
        (chi_square_p_value("NULL", "1"), None),
    ],
    ids=itertools.count(),
)
def test_distributions(spark, formula, expected):
    assert evaluate_sql_expr(spark, formula) == approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "a\tb",
        -1e-300,
        2**62,
        date.min,
        datetime(2024, 3, 10, 2, 30),
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert evaluate_sql_expr(spark, literal([value, None])) == [value, None]


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ([1, 2, 3, 4, 5], [2, 4, 6, 8, 10], (-1.897366596, 5.882352941, 0.107531195)),
        ([2, 4, 6, 8, 10], [1, 2, 3, 4, 5], (1.897366596, 5.882352941, 0.107531195)),
        ([1, 2], [1, 2], (0, 2, 1)),
        ([1, 3], [1] * 5, (1, 1, 0.5)),
        ([1], [1, 2], (None,) * 3),
        ([], [1, 2], (None,) * 3),
        ([0.1] * 30, [0.7] * 30, (None,) * 3),
    ],
)
def test_welch(spark, a, b, expected):
    assert welch_test(make_user_metric_df(spark, {1: a, 2: b}), "x", (1, 2)).first()[
        -3:
    ] == approx(expected)


def test_significance_threshold_is_inclusive_and_nulls_count_as_not_significant(spark):
    p_values_df = spark.createDataFrame(
        enumerate([0.01, 0.05, 0.051, 0.9, None]), "iteration int, p_value double"
    )
    assert p_values_df.selectExpr(significant_pct(0.05)).first()[0] == 40


def test_cuped_t_statistic_is_null_for_perfectly_correlated_covariate(spark):
    rows = [
        (1, arm, x, 3 * x + 1)
        for arm in ("control", "test")
        for x in (1, 7, 23, 1000003)
    ]
    [row] = run_cuped_tests(
        spark.createDataFrame(rows, "experiment_id int, arm string, x bigint, y bigint")
    ).collect()
    assert (row.theta, row.effect, row.t, row.variance_ratio) == approx(
        (3, 0, None, 0), abs=1e-9
    )


def test_ks_distance_ties_resolve_to_smallest_value(spark):
    # The maximum ECDF difference of 0.3 occurs twice, and in double precision 0.9 - 0.6 exceeds 0.3.
    values_df = make_user_metric_df(
        spark, {1: [-1] * 3 + [2] * 6 + [3], 2: [1] * 3 + [2] * 3 + [3] * 4}
    )
    assert_rows(
        compute_ks_distances(values_df, "x"), [(1, 2, 10, 10, 0.3, -1.0, False)]
    )


@pytest.mark.parametrize(
    "values, bins, expected",
    [
        (
            [0, 0.1, 0.2, 0.25, 0.5, 0.5, 0.75, 1],
            None,
            [(0.25, 3), (0.5, 1), (0.75, 2), (1, 2)],
        ),
        ([0] * 7 + [8], None, [(2, 7), (4, 0), (6, 0), (8, 1)]),
        ([0.3] * 3, None, [(0.3, 3)]),
        ([-1, 0, 1, 2, 3, float("nan")], Bins(0, 2, 2), [(1, 1), (2, 2)]),
    ],
)
def test_histogram(spark, values, bins, expected):
    result = compute_histogram(
        make_user_metric_df(spark, {1: values}), "x", bins=bins
    ).select("bin", "bin_high", "count")
    assert_rows(result, [(bin_index, *row) for bin_index, row in enumerate(expected)])


@trials(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.floats(-1e100, 1e100) | strategies.sampled_from([0, 1, 1.001]),
        min_size=1,
    )
)
def test_quantiles_are_exact_at_any_magnitude(spark, values):
    cumulative_df = with_running_totals(
        compute_value_counts(make_user_metric_df(spark, {1: values}), "x"),
        "value",
        ["count"],
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    result = cumulative_df.selectExpr(
        *(quantile_agg("value", "count", p) for p in probabilities)
    ).first()
    assert list(result) == approx(np.quantile(values, probabilities))


def test_correlations_skip_nulls_and_are_null_for_constant_column(spark):
    df = spark.createDataFrame(
        zip([1, 2, 3, 4, 5, 6], [2, 1, 4, 3, 5, None], [0.1] * 5 + [9.0]),
        ["a", "b", "c"],
    )
    results = index_by_key(
        compute_correlation_matrix(df, df.columns), "metric_a", "metric_b"
    )
    assert results["a", "b"][2:] == results["b", "a"][2:] == approx((5, 0.8))
    assert (results["b", "c"][2:], results["c", "c"][2:]) == ((5, None), (6, 1.0))
