"""Test ridge regression on control series against a reference solution, and the structural model on held-out days."""

import re
import tracemalloc
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pytest import approx

from liftlab.functions.expressions import exprs
from liftlab.kernels.structural import expand_models
from liftlab.operators.impact.backtest import backtest
from liftlab.operators.impact.controls import (
    ControlledStudies,
    prepare_controlled_studies,
)
from liftlab.operators.impact.ridge import estimate_ridge_effects
from liftlab.operators.impact.structural import (
    StructuralConfig,
    compute_inclusion_probabilities,
    estimate_structural_daily_effects,
    estimate_structural_effects,
)
from liftlab.periods import Period
from liftlab.plans import impact
from liftlab.scratch import checkpoint
from tests.brute_force import (
    read_all_series,
    slice_period,
    compute_structural_posterior,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    index_by_key,
    make_df,
    plan_of,
    plans_of_checkpoints_and_writes,
    make_readings,
    run_duckdb_sql,
    settings,
)

PRE = Period.starting("2024-01-01", 35)
POST = Period.starting("2024-02-05", 14)
DAYS = PRE.days + POST.days


def reference_ridge_total(
    values: np.ndarray, controls: np.ndarray, post_days: int
) -> float:
    """Return the predicted post-period total, solving ridge as least squares with one extra row per penalised weight."""
    pre_controls = controls[:, : len(values)]
    standardised = (
        controls - pre_controls.mean(axis=1, keepdims=True)
    ) / pre_controls.std(axis=1, ddof=1, keepdims=True)
    design = np.column_stack([np.ones(len(values) + post_days), standardised.T])
    augmented = np.vstack([design[: len(values)], np.eye(len(controls) + 1)[1:]])
    return (
        design[len(values) :]
        @ np.linalg.lstsq(augmented, np.append(values, np.zeros(len(controls))))[0]
    ).sum()


def make_request_tables(
    spark, series: dict[int, np.ndarray], controls: dict[int, list[int]]
):
    """Build the request, control and reading DataFrames. Each key of ``controls`` is both a request ID and its app ID."""
    readings = [
        row
        for app, values in series.items()
        for row in make_readings(app, str(PRE.first), values)
    ]
    requests = [
        (app, app, "visits", PRE.first, PRE.last, POST.first, POST.last)
        for app in controls
    ]
    control_rows = [
        (request_id, app) for request_id, apps in controls.items() for app in apps
    ]
    tables = {
        "impact_requests": requests,
        "impact_controls": control_rows,
        "metric_readings": readings,
    }
    return [make_df(spark, name, rows) for name, rows in tables.items()]


@pytest.fixture(scope="module")
def market_tables(spark):
    """300 apps, each with a trend, weekly seasonality, one true control among six, and no launch effect."""
    rng = np.random.default_rng(11)
    series = {}
    controls = {}
    for app in range(0, 3000, 10):
        controls[app] = list(range(app + 1, app + 7))
        series |= {
            control: 50 + rng.normal(0, 3, DAYS) + rng.normal(size=DAYS).cumsum()
            for control in controls[app]
        }
        trend = rng.normal(0, 0.3) * np.arange(DAYS) + rng.normal(0, 0.2, DAYS).cumsum()
        series[app] = (
            100
            + trend
            + np.resize(rng.normal(0, 3, 7), DAYS)
            + series[app + 4]
            + rng.normal(size=DAYS)
        )
    return make_request_tables(spark, series, controls)


@pytest.fixture(scope="module")
def market(market_tables):
    return prepare_controlled_studies(*market_tables)


@pytest.fixture(scope="module")
def five_controls(spark):
    """One request with five similarly predictive controls, so the posterior is spread over thousands of models."""
    return make_request_tables(
        spark,
        dict(enumerate(np.random.default_rng(14).normal(size=(6, DAYS)))),
        {0: range(1, 6)},
    )


def measure_max_checkpoint_rows(job) -> int:
    """Run ``job`` and return the row count of its largest checkpoint."""
    with patch.object(
        ClassicFrame, "checkpoint", autospec=True, side_effect=ClassicFrame.checkpoint
    ) as checkpoint_spy:
        assert job().collect()
    return max(call.args[0].count() for call in checkpoint_spy.call_args_list)


def test_daily_effects_do_not_checkpoint_models(five_controls):
    studies = prepare_controlled_studies(*five_controls)
    assert (
        measure_max_checkpoint_rows(lambda: estimate_structural_daily_effects(studies))
        == 5
    )


def test_total_effect_and_control_selection_share_one_fit(five_controls):
    studies = prepare_controlled_studies(*five_controls)
    with plans_of_checkpoints_and_writes() as plans:
        effects = estimate_structural_effects(studies)
    assert sum(plan.count("MapInArrow") for plan in [*plans, plan_of(effects)]) == 1


def test_backtest_checkpoints_at_most_one_row_per_series(five_controls):
    assert measure_max_checkpoint_rows(lambda: backtest(*five_controls)) == 6


def test_inclusion_probabilities_do_not_checkpoint_models(five_controls):
    studies = prepare_controlled_studies(*five_controls)
    assert (
        measure_max_checkpoint_rows(lambda: compute_inclusion_probabilities(studies))
        == 5
    )


def test_ridge_effects(spark, data):
    series = read_all_series(data)
    controls_by_request = defaultdict(set)
    for row in run_duckdb_sql(data, "FROM impact_controls").to_pylist():
        controls_by_request[row["request_id"]].add(row["app_id"])
    requests = {
        row["request_id"]: row
        for row in run_duckdb_sql(data, "FROM impact_requests").to_pylist()
    }
    with settings(spark, LARGE_SCALE_SETTINGS):
        result = index_by_key(impact.impact_with_controls(spark, data), "request_id")
    assert (
        result.keys()
        == index_by_key(
            impact.impact_request_batch(spark, data).where("status = 'ok'"),
            "request_id",
        ).keys()
    )

    for request_id, row in result.items():
        request = requests[request_id]
        target = series[request["app_id"], request["metric"]]
        pre, post = (
            slice_period(
                target, Period(request[f"{part}_first"], request[f"{part}_last"])
            )
            for part in ("pre", "post")
        )
        controls = [
            series.get((app, request["metric"]), {})
            for app in controls_by_request[request_id] - {request["app_id"]}
        ]
        aligned = [[points.get(day) for day in [*pre, *post]] for points in controls]
        usable = [
            values
            for values in aligned
            if None not in values and len(set(values[: len(pre)])) > 1
        ]
        predicted = reference_ridge_total(
            np.array([*pre.values()]),
            np.reshape(usable, (-1, len(pre) + len(post))),
            len(post),
        )
        assert row[1:4] == approx((len(usable), sum(post.values()), predicted))
        assert row.effect == approx(row.actual - row.predicted)


def test_request_with_many_controls_uses_all_of_them(spark):
    rng = np.random.default_rng(2)
    series = dict(enumerate(rng.normal(size=(1500, DAYS))))
    series[0] = 3 * series[777] + rng.normal(0, 0.3, DAYS)
    controls = {0: list(range(2, 1500)), 1: [2, 3]}
    with settings(spark, LARGE_SCALE_SETTINGS):
        studies = prepare_controlled_studies(
            *make_request_tables(spark, series, controls)
        )
        ridge = index_by_key(estimate_ridge_effects(studies), "request_id")
        structural = index_by_key(estimate_structural_effects(studies), "request_id")
    for request_id, apps in controls.items():
        expected = reference_ridge_total(
            series[request_id][: PRE.days],
            np.array([series[app] for app in apps]),
            POST.days,
        )
        assert (ridge[request_id].controls_used, ridge[request_id].predicted) == approx(
            (len(apps), expected)
        )
        assert structural[request_id].controls_offered == len(apps)
    assert (structural[0].top_control, structural[0].top_inclusion) == approx((777, 1))


def test_structural_intervals_have_nominal_coverage_on_held_out_days(market):
    rows = estimate_structural_effects(market).toPandas()
    assert (
        0.92
        <= rows.actual.between(rows.predicted_lower, rows.predicted_upper).mean()
        <= 0.995
    )
    assert (rows.top_control == rows.request_id + 4).mean() > 0.98
    assert rows.controls_selected.mean() == approx(1, abs=0.2)


def test_inclusion_probabilities_identify_true_controls(market):
    rows = compute_inclusion_probabilities(market).toPandas()
    is_true_control = rows.app_id == rows.request_id + 4
    assert len(rows) == 6 * is_true_control.sum() == 1800
    assert (
        rows.inclusion[is_true_control].mean() > 0.98
        and rows.inclusion[~is_true_control].mean() < 0.2
    )


def test_backtest_prefers_data_generating_model(market_tables):
    result = index_by_key(backtest(*market_tables), "model")
    assert {row.requests for row in result.values()} == {300}
    for model in ("local_level", "trend", "ridge"):
        assert result["structural"].error_pct < 0.6 * result[model].error_pct
    assert (
        result["local_level"].covered_pct < 70 < 92 < result["structural"].covered_pct
    )
    assert result["ridge"].covered_pct is None


def test_backtest_ignores_post_period_readings(market_tables):
    requests, controls, readings = market_tables
    assert_same_table(
        backtest(requests, controls, readings.where(PRE.covers())),
        backtest(*market_tables),
    )


def test_model_subsampling_approximates_full_enumeration(spark):
    rng = np.random.default_rng(6)
    common_factor = rng.normal(size=DAYS)
    series = {app: common_factor + rng.normal(0, 0.7, DAYS) for app in range(15)}
    studies = prepare_controlled_studies(
        *make_request_tables(
            spark, series, {app: list(range(5, 15)) for app in range(5)}
        )
    )
    subsampled = index_by_key(estimate_structural_effects(studies), "request_id")

    columns = ("predicted", "predicted_lower", "predicted_upper")
    for request_id, exact in index_by_key(
        estimate_structural_effects(studies, StructuralConfig(models=10**9)),
        "request_id",
    ).items():
        error = max(
            abs(subsampled[request_id][column] - exact[column]) for column in columns
        )
        assert 0 < error < 0.02 * (exact.predicted_upper - exact.predicted_lower)


def test_sixty_control_estimates_are_stable_with_ten_times_more_models(spark):
    rng = np.random.default_rng(8)
    common_factor = rng.normal(size=DAYS)
    series = {
        app: common_factor * (app < 15) + rng.normal(0, 0.7, DAYS) for app in range(63)
    }
    studies = prepare_controlled_studies(
        *make_request_tables(
            spark, series, {app: list(range(3, 63)) for app in range(3)}
        )
    )
    result, reference = (
        estimate_structural_effects(studies, StructuralConfig(n))
        .orderBy("request_id")
        .toPandas()
        for n in (3200, 32_000)
    )
    for column in ("predicted", "predicted_lower", "predicted_upper"):
        assert (
            (result[column] - reference[column]).abs()
            < 0.03 * (reference.predicted_upper - reference.predicted_lower)
        ).all()
    result, reference = (
        index_by_key(
            compute_inclusion_probabilities(studies, StructuralConfig(n)),
            "request_id",
            "app_id",
        )
        for n in (3200, 32_000)
    )
    assert (
        max(
            abs(result[key].inclusion - row.inclusion) for key, row in reference.items()
        )
        < 0.1
    )


def test_weakly_correlated_control_is_selected_over_spurious_ones_at_any_block_size(
    spark,
):
    rng = np.random.default_rng(5)
    trend = 2.0 * np.arange(DAYS)
    series = {app: trend + rng.normal(size=DAYS) for app in range(200)}
    series[200] = rng.normal(0, 5, DAYS)
    series[0] += series[200]
    studies = prepare_controlled_studies(
        *make_request_tables(
            spark, series, {0: list(range(1, 201)), 1: list(range(2, 90))}
        )
    )
    inclusion = compute_inclusion_probabilities(studies).toPandas()
    effects = estimate_structural_effects(studies).toArrow()
    assert len(inclusion) == 288 and inclusion.inclusion.notna().all()
    assert inclusion.query("request_id == 0 and inclusion > 0.9").app_id.tolist() == [
        200
    ]
    reference = index_by_key(
        estimate_structural_effects(studies, StructuralConfig(models=32_000)),
        "request_id",
    )
    for row in effects.to_pylist():
        lower = reference[row["request_id"]].predicted_lower
        upper = reference[row["request_id"]].predicted_upper
        assert (row["predicted_lower"], row["predicted_upper"]) == approx(
            (lower, upper), abs=0.03 * (upper - lower)
        )
    with settings(spark, {"spark.liftlab.controlsPerTask": "70"}):
        assert_same_table(estimate_structural_effects(studies), effects)


def test_control_with_gaps_is_selected_and_widens_interval_only_on_missing_day(spark):
    rng = np.random.default_rng(9)
    series = dict(enumerate(rng.normal(0, 3, (4, DAYS)).cumsum(axis=1)))
    series[0] = series[1] + rng.normal(0, 0.5, DAYS)
    series[1] = [
        None if day in (10, PRE.days + 3) else value
        for day, value in enumerate(series[1])
    ]
    series[3] = series[3][: PRE.days + 2]
    studies = prepare_controlled_studies(
        *make_request_tables(spark, series, {0: [1, 2, 3]})
    )
    result = index_by_key(compute_inclusion_probabilities(studies), "app_id")
    assert (
        result.keys() == {1, 2}
        and result[1].inclusion > 0.99
        and estimate_ridge_effects(studies).first().controls_used == 1
    )
    daily = estimate_structural_daily_effects(studies).orderBy("day").toPandas()
    widths = daily.effect_upper - daily.effect_lower
    assert widths[3] > 2 * max(widths[2], widths[4])


def test_structural_fit_matches_brute_force_posterior(spark):
    rng = np.random.default_rng(3)
    days = np.sort(rng.choice(DAYS, 36, replace=False))
    controls = rng.normal(size=(3, DAYS))
    target = 0.7 * controls[1] + 0.1 * np.arange(DAYS) + rng.normal(size=DAYS)
    pre_days = days[days < PRE.days]
    series = [
        (values - values[pre_days].mean()) / values[pre_days].std(ddof=1)
        for values in (target, *controls)
    ]
    exact = compute_structural_posterior(
        days.astype(float), series[0][pre_days], np.array(series)[1:, days]
    )
    series[0] = [value if day in days else None for day, value in enumerate(series[0])]
    studies = prepare_controlled_studies(
        *make_request_tables(spark, dict(enumerate(series)), {0: [1, 2, 3]})
    )

    assert list(
        compute_inclusion_probabilities(studies).orderBy("app_id").toPandas().inclusion
    ) == approx(exact.inclusion, abs=1e-6)
    result = estimate_structural_daily_effects(studies).orderBy("day").toPandas()
    assert [*result.predicted, *(result.cum_actual - result.cum_effect)] == approx(
        exact.means, abs=1e-6
    )
    for side, probability in (("upper", 0.025), ("lower", 0.975)):
        bounds = np.append(
            result.actual - result[f"effect_{side}"],
            result.cum_actual - result[f"cum_{side}"],
        )
        assert exact.shares_below(bounds) == approx(
            np.full(len(bounds), probability), abs=2e-6
        )


def test_five_year_fit_has_low_peak_memory():
    rng = np.random.default_rng(1)
    days = np.arange(5 * 365 + 14.0)
    controls = rng.normal(size=(6, len(days)))
    series = np.append(controls[4] + rng.normal(size=len(days)), controls)
    tracemalloc.start()
    [(_, _, members, _, log_mass, sum_squares)] = expand_models(
        days, 5 * 365, series, np.arange(6), np.zeros(6), 912, 3200
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    log_weight = log_mass - 912 * np.log(sum_squares)
    assert (members[log_weight > log_weight.max() - 20] == 5).any(
        axis=1
    ).all() and peak_bytes < 40e6


def test_job_count_does_not_grow_from_2k_to_100k_controls(spark):
    rng = np.random.default_rng(12)
    controls = rng.normal(size=(100_000, DAYS))
    # The second control is too weak to detect until the first has been regressed out.
    target = 10 * controls[7] + controls[1234] + rng.normal(0, 0.1, DAYS)
    studies = prepare_controlled_studies(
        *make_request_tables(spark, {-1: target}, {-1: []})
    ).studies
    standardised = pa.FixedSizeListArray.from_arrays(controls.ravel(), DAYS).cast(
        pa.list_(pa.float64())
    )
    control_table = pa.table(
        {
            "request_id": np.full(len(controls), -1),
            "app_id": range(len(controls)),
            "standard": standardised,
        }
    )
    control_table = checkpoint(
        spark.createDataFrame(control_table).selectExpr("*", "0D AS remoteness")
    )
    job_counts = []
    for count in (2000, len(controls)):
        with plans_of_checkpoints_and_writes() as plans:
            result = compute_inclusion_probabilities(
                ControlledStudies(studies, control_table.where(f"app_id < {count}"))
            ).toPandas()
        assert len(result) == count and sorted(
            result.app_id[result.inclusion > 0.99]
        ) == [7, 1234]
        job_counts.append(len(plans))
    [*_, filtering_plan], [*_, sampling_plan] = (
        [plan for plan in plans if marker in plan]
        for marker in ("_products", "priority")
    )
    assert job_counts[0] == job_counts[1] and re.search(
        r"hashpartitioning\(request_id#\w+, block", filtering_plan
    )
    assert re.search("WindowGroupLimit .* Partial", sampling_plan)


def test_candidate_sampling_approximates_using_all_controls(spark):
    rng = np.random.default_rng(13)
    common_factor = rng.normal(size=DAYS)
    series = {
        app: common_factor * (app < 8) + rng.normal(0, 0.7, DAYS) for app in range(603)
    }
    studies = prepare_controlled_studies(
        *make_request_tables(
            spark, series, {app: list(range(3, 603)) for app in range(3)}
        )
    )
    configs = StructuralConfig(), StructuralConfig(candidates=600)
    sampled, full = (
        estimate_structural_effects(studies, config).orderBy("request_id").toPandas()
        for config in configs
    )
    for column in ("predicted", "predicted_lower", "predicted_upper"):
        assert (
            max(
                (sampled[column] - full[column]).abs()
                / (full.predicted_upper - full.predicted_lower)
            )
            < 0.04
        )


def test_daily_effects_have_nominal_coverage_and_sum_to_total(market):
    daily = (
        estimate_structural_daily_effects(market)
        .orderBy("request_id", "day")
        .toPandas()
    )
    assert (
        len(daily) == 300 * POST.days
        and 0.92
        <= ((daily.effect_lower < 0) & (daily.effect_upper > 0)).mean()
        <= 0.995
    )
    assert daily.cum_effect.to_numpy() == approx(
        daily.groupby("request_id").effect.cumsum().to_numpy(), abs=1e-6
    )
    last_day = daily.groupby("request_id").last()[
        ["cum_actual", "cum_effect", "cum_lower", "cum_upper"]
    ]
    columns = ["actual", "effect", "effect_lower", "effect_upper"]
    totals = (
        estimate_structural_effects(market).orderBy("request_id").toPandas()[columns]
    )
    assert last_day.to_numpy() == approx(totals.to_numpy(), abs=1e-6)


def test_backtest_excludes_overlapping_periods_and_counts_failed_fits_separately(spark):
    rng = np.random.default_rng(7)
    series = {
        1: rng.normal(size=DAYS),
        2: rng.normal(size=DAYS),
        3: 1e300 * rng.normal(size=DAYS),
    }
    requests, controls, readings = make_request_tables(
        spark, series, {1: [], 2: [], 3: [1, 2]}
    )
    overlapping = requests.withColumns(
        exprs(post_first="if(request_id = 2, pre_last, post_first)")
    )
    result = index_by_key(backtest(overlapping, controls, readings), "model")
    assert {row.requests + row.failed for row in result.values()} == {2}
    assert result["structural"].failed == result["local_level"].failed == 1


def test_shock_shared_with_controls_is_not_reported_as_effect(spark):
    rng = np.random.default_rng(4)
    is_post = np.arange(DAYS) >= PRE.days
    common_factor = rng.normal(0, 5, DAYS) + 10 * is_post
    series = {app: 100 + common_factor + rng.normal(0, 0.5, DAYS) for app in (1, 2, 3)}
    series[2] += 8 * is_post
    studies = prepare_controlled_studies(
        *make_request_tables(spark, series, {1: [3], 2: [3]})
    )
    result = index_by_key(estimate_structural_effects(studies), "request_id")
    assert result[1].effect_lower < 0 < result[1].effect_upper
    assert (
        0 < result[2].effect_lower < 8 * POST.days < result[2].effect_upper
        and result[2].p_value < 0.01
    )


def test_structural_model_covers_every_request_and_matches_under_large_scale_settings(
    spark, data
):
    effects = impact.impact_structural_model(spark, data).toArrow()
    shared_columns = ["request_id", "status", "actual"]
    assert_same_table(
        impact.impact_request_batch(spark, data).select(shared_columns),
        effects.select(shared_columns),
    )
    ok_rows = effects.to_pandas().query("status == 'ok'")
    assert ok_rows.predicted.between(
        ok_rows.predicted_lower, ok_rows.predicted_upper
    ).all()
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_same_table(impact.impact_structural_model(spark, data), effects)
