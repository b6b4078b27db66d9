"""End-to-end tests for the campaign impact jobs, starting from the raw event log."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from liftlab.operators.impact.campaign import CAMPAIGN_METRICS
from liftlab.periods import Period, StudyPeriods
from liftlab.plans import impact, metrics_sql
from liftlab.plans.defaults import CAMPAIGN_STUDY
from tests.brute_force import (
    DenseLocalLevel,
    slice_period,
    to_day_ordinals,
    find_root,
    get_series_status,
    student_t_p_value,
)
from tests.support import (
    add_file,
    make_arrow_table,
    assert_same_table,
    index_by_key,
    run_duckdb_sql,
)

PRE = CAMPAIGN_STUDY.pre
POST = CAMPAIGN_STUDY.post


@pytest.fixture(scope="module")
def series(data):
    daily_rows = run_duckdb_sql(data, metrics_sql.DAILY_METRICS).to_pylist()
    return {
        metric: {
            row["day"]: row[metric] for row in daily_rows if row[metric] is not None
        }
        for metric in CAMPAIGN_METRICS
    }


def fit_linear_trend(points):
    """Fit an OLS trend and return the (intercept, slope) coefficients, their covariance and the residual variance."""
    design_matrix = np.column_stack(
        [np.ones(len(points)), to_day_ordinals(points) - POST.first.toordinal()]
    )
    coefficients, [residual_sum_squares], *_ = np.linalg.lstsq(
        design_matrix, list(points.values())
    )
    variance = residual_sum_squares / (len(points) - 2)
    return (
        coefficients,
        variance * np.linalg.inv(design_matrix.T @ design_matrix),
        variance,
    )


def test_impact_study_and_output_tables_match_reference(spark, data, series, tmp_path):
    results = index_by_key(
        impact.campaign_impact_study(spark, data, output=str(tmp_path)), "metric"
    )
    assert results.keys() == series.keys()
    for metric, row in results.items():
        model = DenseLocalLevel(slice_period(series[metric], PRE))
        post = slice_period(series[metric], POST)
        last_week = slice_period(post, Period.ending(POST.last, 7))
        post_forecast = model.predict_sum(post)
        last_week_forecast = model.predict_sum(last_week)
        assert (row.post_days, row.actual) == approx((len(post), sum(post.values())))
        assert row.late_actual == approx(sum(last_week.values()))
        assert post_forecast.matches(
            row.predicted, row.predicted_lower, row.predicted_upper
        )
        assert last_week_forecast.matches(
            last_week_forecast.mean, row.late_lower, row.late_upper
        )
        assert row.p_value == approx(post_forecast.tail(row.actual), abs=0.001)
        assert (row.effect, row.relative_effect) == approx(
            (row.actual - row.predicted, row.actual / row.predicted - 1)
        )

    tables = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.glob("[a-z]*")
    }
    assert_same_table(
        tables["daily_metrics"], run_duckdb_sql(data, metrics_sql.DAILY_METRICS)
    )
    assert_same_table(
        tables["pre_post_series"], run_duckdb_sql(data, metrics_sql.PRE_POST_SERIES)
    )
    assert_same_table(
        tables["metric_correlations"],
        run_duckdb_sql(data, metrics_sql.METRIC_CORRELATIONS),
    )
    latest_effects = {
        row.metric: row for row in tables["daily_effects"].orderBy("day").collect()
    }
    summaries = index_by_key(tables["summary"], "metric", "measure")
    reports = index_by_key(tables["report"], "metric")
    for metric, row in results.items():
        effects = (
            latest_effects[metric].cum_effect,
            summaries[metric, "cumulative"].effect,
            reports[metric].effect,
        )
        assert effects == approx((row.effect,) * 3)


def test_report_flags_pre_period_trend_and_significance(spark, data, series):
    for metric, row in index_by_key(
        impact.impact_report(spark, data), "metric"
    ).items():
        (_, slope), covariance, _ = fit_linear_trend(slice_period(series[metric], PRE))
        assert row.pre_slope == approx(slope)
        assert (
            row.trend_warning
            == (abs(slope) > 2 * math.sqrt(covariance[1, 1]))
            == ("trend" in row.report)
        )
        assert (
            row.significant
            == (not row.effect_lower <= 0 <= row.effect_upper)
            == ("is significant" in row.report)
        )


def test_trend_adjusted_impact_matches_ols_forecast(spark, data, series):
    results = index_by_key(impact.impact_trend_adjusted(spark, data), "metric")
    for metric, points in series.items():
        pre, post = slice_period(points, PRE), slice_period(points, POST)
        coefficients, covariance, variance = fit_linear_trend(pre)
        design_sums = np.array(
            [len(post), (to_day_ordinals(post) - POST.first.toordinal()).sum()]
        )
        t_critical = find_root(
            lambda t: 0.05 - student_t_p_value(t, len(pre) - 2)[0], 0, 20
        )
        margin = t_critical * math.sqrt(
            design_sums @ covariance @ design_sums + len(post) * variance
        )
        actual = sum(post.values())
        predicted = design_sums @ coefficients
        expected = (
            coefficients[1],
            actual,
            predicted,
            predicted - margin,
            predicted + margin,
            actual - predicted,
        )
        assert results[metric].status == "ok" and results[metric][2:] == approx(
            expected
        )


def test_impact_by_city_matches_reference(spark, data):
    city_series = defaultdict(lambda: dict.fromkeys(CAMPAIGN_STUDY.span.dates(), 0))
    for row in run_duckdb_sql(
        data, f"FROM ({metrics_sql.DAILY_METRICS_BY_SEGMENT}) WHERE attribute = 'city'"
    ).to_pylist():
        for metric in ("dau", "views", "likes"):
            city_series[row["segment"], metric][row["day"]] = row[metric]
    results = index_by_key(impact.impact_by_city(spark, data), "city", "metric")
    assert results.keys() == city_series.keys()
    for key, row in results.items():
        pre = slice_period(city_series[key], PRE)
        post = slice_period(city_series[key], POST)
        assert (row.status, row.actual) == (
            get_series_status(pre, post),
            sum(post.values()),
        )
        if row.status == "ok":
            expected_forecast = DenseLocalLevel(pre).predict_sum(post)
            assert expected_forecast.matches(
                row.predicted, row.predicted_lower, row.predicted_upper
            )
        else:
            assert set(row[4:]) == {None}


def test_degenerate_metrics_do_not_affect_other_metrics(spark, tmp_path):
    indexed_days = list(enumerate(CAMPAIGN_STUDY.span.dates()))
    share_events = [
        (user_id, post_id, "share", f"{day} 12:00", 2)
        for post_id, day in indexed_days
        for user_id in range(1 + post_id % 3)
    ]
    add_file(tmp_path, "feed_actions", make_arrow_table("feed_actions", share_events))
    results = index_by_key(
        impact.campaign_impact_study(spark, str(tmp_path), ["dau", "new_posts", "ctr"]),
        "metric",
    )
    assert {metric: (row.status, row.verdict) for metric, row in results.items()} == {
        "dau": ("ok", "none"),
        "new_posts": ("constant", None),
        "ctr": ("short", None),
    }
    assert (results["ctr"].post_days, results["ctr"].actual) == (0, 0)


def test_rejects_invalid_periods_and_unknown_metrics(spark, tiny_data):
    with pytest.raises(ValueError, match="must end before"):
        StudyPeriods(Period("2024-01-01", "2024-01-12"), POST)
    with pytest.raises(ValueError, match="must end before"):
        StudyPeriods(POST, PRE)
    with pytest.raises(ValueError, match="reversed"):
        Period("2024-01-02", "2024-01-01")
    with pytest.raises(ValueError, match="revenue"):
        impact.campaign_impact_study(spark, tiny_data, ["views", "revenue"])
