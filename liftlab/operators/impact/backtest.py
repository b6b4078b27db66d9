"""Backtesting of counterfactual models on a holdout window from before each launch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, is_finite, literal, aliased_columns
from liftlab.functions.ratios import percentage
from liftlab.operators.impact.controls import prepare_controlled_studies
from liftlab.operators.impact.local_level import total_effects
from liftlab.operators.impact.ridge import estimate_ridge_effects
from liftlab.operators.impact.structural import estimate_structural_effects
from liftlab.operators.impact.studies import IS_OK
from liftlab.operators.impact.trend import estimate_trend_adjusted_effects


def build_holdout_requests(requests: DataFrame, holdout_days: int) -> DataFrame:
    """Rewrite each request so that the last ``holdout_days`` of its pre-period become its post-period.

    Requests are dropped unless their pre-period is known to end before the launch.
    """
    period_cols = aliased_columns(
        pre_last=f"date_sub(pre_last, {holdout_days})",
        post_first=f"date_sub(pre_last, {holdout_days - 1})",
        post_last="pre_last",
    )
    return requests.filter("pre_last < post_first").select(
        "request_id", "app_id", "metric", "pre_first", *period_cols
    )


def backtest(
    requests: DataFrame,
    listed_controls: DataFrame,
    readings: DataFrame,
    holdout_days: int = 7,
) -> DataFrame:
    """Return the number of ``requests`` scored, the mean error and the 95% interval coverage per metric and model.

    ``error_pct`` is the symmetric mean absolute percentage error (sMAPE) of the totals, which limits the influence of
    any one outlier series. Ridge regression has no interval, so its ``covered_pct`` is null. Fits without a finite
    prediction are excluded from scoring and counted in ``failed``.
    """
    prepared = prepare_controlled_studies(
        build_holdout_requests(requests, holdout_days), listed_controls, readings
    )
    valid_studies = prepared.studies.filter(IS_OK)
    null_interval_cols = exprs(
        predicted_lower="double(NULL)", predicted_upper="double(NULL)"
    )
    estimates = {
        "local_level": total_effects(valid_studies),
        "trend": estimate_trend_adjusted_effects(valid_studies),
        "ridge": estimate_ridge_effects(prepared).withColumns(null_interval_cols),
        "structural": estimate_structural_effects(
            prepared._replace(studies=valid_studies)
        ),
    }
    relative_error = percentage("abs(effect)", "(abs(actual) + abs(predicted)) / 2")
    score_cols = aliased_columns(
        error=f"if({is_finite('effect')}, coalesce({relative_error}, 0), NULL)",
        covered="int(predicted_lower <= actual AND actual <= predicted_upper)",
    )
    scored_dfs = [
        df.select("request_id", *aliased_columns(model=literal(model)), *score_cols)
        for model, df in estimates.items()
    ]
    scores = reduce(DataFrame.union, scored_dfs).join(
        requests.select("request_id", "metric"), "request_id"
    )
    aggs = aliased_columns(
        requests="count(error)",
        failed="count_if(error IS NULL)",
        error_pct="avg(error)",
        covered_pct="100 * avg(covered) FILTER (WHERE error IS NOT NULL)",
    )
    return scores.groupBy("metric", "model").agg(*aggs)
