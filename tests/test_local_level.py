"""Tests for the local-level jobs against dense Gaussian conditioning and on synthetic series with known effects."""

from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pytest import approx

from liftlab.operators.impact import levels
from liftlab.operators.impact.report import build_report
from liftlab.operators.impact.studies import build_studies, collect_histories
from liftlab.periods import Period
from liftlab.plans import impact
from liftlab.plans.defaults import CAMPAIGN_STUDY, PLACEBO_START_DATES
from liftlab.sources.readings import get_all_series_daily_values
from tests.brute_force import (
    DenseLocalLevel,
    read_all_series,
    slice_period,
    level_log_likelihood,
    get_series_status,
)
from tests.support import index_by_key, make_df, make_readings, run_duckdb_sql

PRE = CAMPAIGN_STUDY.pre
POST = CAMPAIGN_STUDY.post
LAST_WEEK = Period.ending(POST.last, 7)
WEEKLY_PATTERN = 100 + np.resize([0, 2, -1, 1, -2, 3, -3], 35)


def make_histories(spark, series: dict, first_day: str = str(PRE.first)):
    rows = [
        row
        for name, values in series.items()
        for row in make_readings(1, first_day, values, name)
    ]
    return collect_histories(
        get_all_series_daily_values(make_df(spark, "metric_readings", rows)), ["metric"]
    )


@pytest.fixture(scope="module")
def series(data):
    return read_all_series(data)


@pytest.fixture(scope="module")
def models(series):
    valid_series = {
        key: points
        for key, points in series.items()
        if get_series_status(slice_period(points, PRE), slice_period(points, POST))
        == "ok"
    }
    return {
        key: DenseLocalLevel(slice_period(points, PRE))
        for key, points in sorted(valid_series.items())
    }


@pytest.fixture(scope="module")
def stories(spark):
    day = np.arange(35)
    series = {
        "flat": WEEKLY_PATTERN,
        "pulse": WEEKLY_PATTERN + 30 * ((day >= 14) & (day <= 20)),
        "step": WEEKLY_PATTERN + 30 * (day >= 14),
        "slump": WEEKLY_PATTERN - 30 * (day >= 14),
        "trend": WEEKLY_PATTERN + 2 * day,
        "constant": [5] * 35,
        "short": [None] * 12 + [1, 2, 3],
        "no_post": WEEKLY_PATTERN[:14],
    }
    return build_studies(make_histories(spark, series), CAMPAIGN_STUDY)


def test_fit(spark, data, series, models):
    results = index_by_key(impact.impact_fit(spark, data), "app_id", "metric")
    assert results.keys() == series.keys()
    for key, row in results.items():
        pre = slice_period(series[key], PRE)
        assert (row.status, row.pre_days) == (
            get_series_status(pre, slice_period(series[key], POST)),
            len(pre),
        )
        if key not in models:
            assert set(row[4:]) == {None}
            continue
        model = models[key]
        assert (row.pre_mean, row.pre_sd) == approx((model.mean, model.sd))
        assert row.level == approx(
            model.predict_sum([POST.first]).mean, abs=0.001 * model.sd
        )
        assert (row.step_sd, row.noise_sd) == approx(
            model.median_deviations(), rel=0.01
        )


def test_pre_period_fit(spark, data, series, models):
    results = index_by_key(
        impact.impact_pre_period_fit(spark, data), "app_id", "metric", "day"
    )
    assert results.keys() == {
        (*key, day) for key in models for day in slice_period(series[key], PRE)
    }
    for key in list(models)[:25]:
        points = list(slice_period(series[key], PRE).items())
        assert results[*key, points[0][0]][3:] == (points[0][1], *[None] * 5)
        for index, (day, value) in list(enumerate(points))[1:]:
            row = results[*key, day]
            assert (
                models[key].predict_next(dict(points[:index]), day).matches(*row[4:7])
            )
            assert (row.actual, row.residual) == approx((value, value - row.predicted))
            assert row.outside != (row.predicted_lower <= value <= row.predicted_upper)


def test_forecast(spark, data, series, models):
    results = index_by_key(
        impact.impact_forecast(spark, data), "app_id", "metric", "day"
    )
    assert results.keys() == {(*key, day) for key in models for day in POST.dates()}
    assert all(
        row.actual == series[key[:2]].get(row.day) for key, row in results.items()
    )
    for key, model in models.items():
        for day in (POST.first, POST.last):
            assert model.predict_sum([day]).matches(*results[*key, day][-3:])


def test_daily_effects(spark, data, series, models):
    results = index_by_key(
        impact.impact_daily_effects(spark, data), "app_id", "metric", "day"
    )
    assert results.keys() == {
        (*key, day) for key in models for day in slice_period(series[key], POST)
    }
    for (*key, day), row in sorted(results.items())[::13]:
        model = models[*key]
        points_to_date = slice_period(series[*key], Period(POST.first, day))
        assert (row.actual, row.cum_actual) == approx(
            (points_to_date[day], sum(points_to_date.values()))
        )
        effects = np.array([row.effect, row.effect_upper, row.effect_lower])
        assert model.predict_sum([day]).matches(*(row.actual - effects))
        effects = np.array([row.cum_effect, row.cum_upper, row.cum_lower])
        assert model.predict_sum(points_to_date).matches(*(row.cum_actual - effects))


def test_summary(spark, data, series, models):
    results = index_by_key(
        impact.impact_summary(spark, data), "app_id", "metric", "measure"
    )
    assert len(results) == 2 * len(models)
    for key, model in models.items():
        row = results[*key, "cumulative"]
        post = slice_period(series[key], POST)
        expected = model.predict_sum(post)
        assert (row.post_days, row.actual) == approx((len(post), sum(post.values())))
        assert expected.matches(row.predicted, row.predicted_lower, row.predicted_upper)
        assert row.p_value == approx(expected.tail(row.actual), abs=0.001)
        assert len(slice_period(series[key], PRE)) < 7 or row.predicted_sd == approx(
            expected.sd, rel=0.01
        )

        effects = row.actual - np.array(
            [row.predicted_upper, row.predicted, row.predicted_lower]
        )
        assert [row.effect_lower, row.effect, row.effect_upper] == approx(effects)
        assert [row.relative_lower, row.relative_effect, row.relative_upper] == approx(
            sorted(effects / row.predicted)
        )
        average = results[*key, "average"]
        assert (
            average[4:12] == approx(np.array(row[4:12]) / len(post))
            and average[12:] == row[12:]
        )


def test_persistence(spark, data, series, models):
    results = index_by_key(impact.impact_persistence(spark, data), "app_id", "metric")
    assert results.keys() == series.keys()
    for key, row in results.items():
        outside_interval = {}
        for prefix, period in {"total": POST, "late": LAST_WEEK}.items():
            points = slice_period(series[key], period)
            actual, lower, upper = (
                row[f"{prefix}_{suffix}"] for suffix in ("actual", "lower", "upper")
            )
            assert actual == (approx(sum(points.values())) if points else None)
            if points and key in models:
                expected = models[key].predict_sum(points)
                assert expected.matches(expected.mean, lower, upper)
                outside_interval[prefix] = not lower <= actual <= upper
            else:
                assert lower is upper is None
        verdict = (
            "sustained"
            if outside_interval.get("late")
            else "transient" if outside_interval.get("total") else "none"
        )
        assert row.verdict == (verdict if key in models else None)


def test_placebo_check(spark, data, series):
    tested = Counter()
    min_flagged = Counter()
    max_flagged = Counter()
    for start in PLACEBO_START_DATES:
        for (_, metric), points in series.items():
            pre = slice_period(points, Period.ending(start - timedelta(1), 14))
            post = slice_period(points, Period.starting(start, 7))
            if get_series_status(pre, post) == "ok":
                p_value = (
                    DenseLocalLevel(pre).predict_sum(post).tail(sum(post.values()))
                )
                tested[start, metric] += 1
                min_flagged[start, metric] += p_value < 0.0245
                max_flagged[start, metric] += p_value < 0.0255
    results = index_by_key(
        impact.impact_placebo_check(spark, data), "fake_start", "metric"
    )
    assert {key: row.series_tested for key, row in results.items()} == tested
    for key, row in results.items():
        assert min_flagged[key] <= row.flagged <= max_flagged[key]
        assert row.flagged_pct == approx(100 * row.flagged / row.series_tested)


def test_request_batch(spark, data, series):
    requests = run_duckdb_sql(data, "FROM impact_requests").to_pylist()
    results = index_by_key(impact.impact_request_batch(spark, data), "request_id")
    assert len(results) == len(requests)
    for request in requests:
        row = results[request["request_id"]]
        points = series.get((request["app_id"], request["metric"]))
        dates = [
            request[name]
            for name in ("pre_first", "pre_last", "post_first", "post_last")
        ]
        if None in dates or not dates[0] <= dates[1] < dates[2] <= dates[3]:
            assert row.status == "bad_periods"
        elif points is None:
            assert row.status == "no_series"
        else:
            pre = slice_period(points, Period(*dates[:2]))
            post = slice_period(points, Period(*dates[2:]))
            assert row.status == get_series_status(pre, post)
        if row.status != "ok":
            assert set(row[2:]) == {None}
            continue
        assert (row.pre_days, row.post_days, row.actual) == approx(
            (len(pre), len(post), sum(post.values()))
        )
        assert (
            DenseLocalLevel(pre)
            .predict_sum(post)
            .matches(row.predicted, row.predicted_lower, row.predicted_upper)
        )
        assert row.effect == approx(row.actual - row.predicted)


def test_fitted_variances_maximize_likelihood(spark, data, series):
    training_series = {
        key: slice_period(points, Period(date.min, PRE.last))
        for key, points in series.items()
    }
    results = index_by_key(impact.level_variance_fit(spark, data), "app_id", "metric")
    assert results.keys() == {
        key
        for key, points in training_series.items()
        if get_series_status(points, points) == "ok"
    }
    for key, row in results.items():
        assert (
            row.days == len(training_series[key])
            and min(row.step_var, row.noise_var) >= 0
        )
        assert row.log_likelihood == approx(
            level_log_likelihood(training_series[key], row.step_var, row.noise_var),
            abs=1e-6,
        )
    step_shares = [0, *(1 / (1 + np.exp(np.linspace(-6, 10, 33)))), 1]
    for key, row in sorted(results.items())[:25]:
        total_variances = (row.step_var + row.noise_var) * np.exp(
            np.linspace(-1.5, 1.5, 31)
        )
        for share, total in product(step_shares, total_variances):
            assert (
                row.log_likelihood
                > level_log_likelihood(
                    training_series[key], total * share, total * (1 - share)
                )
                - 1e-4
            )


def test_report_text_matches_estimates(stories):
    reports = {
        name: row.report
        for name, row in index_by_key(build_report(stories), "metric").items()
    }
    assert all(name in report for name, report in reports.items())
    assert (
        "an increase of 630.0 (30.0%)" in reports["step"]
        and "is significant" in reports["step"]
    )
    assert "a decrease of 630.0" in reports["slump"]
    assert "not significant" in reports["flat"]
    assert [name for name, report in reports.items() if "earlier trend" in report] == [
        "trend"
    ]
    assert "fewer than three" in reports["short"] and "all equal" in reports["constant"]


def test_kalman_filter_matches_worked_example(spark):
    rows = (
        levels.estimate_local_levels(make_histories(spark, {"x": [10, 12, 11, 13]}))
        .orderBy("day")
        .collect()
    )
    assert (rows[0].forecast, rows[0].filtered) == (None, 10)
    assert rows[-1].filtered == rows[-1].smoothed == approx(11.857143)
