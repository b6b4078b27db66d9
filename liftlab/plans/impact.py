"""Jobs that estimate the causal impact of a campaign or launch for product metrics, app series and impact requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators.impact import (
    backtest,
    campaign,
    levels,
    local_level,
    report,
    ridge,
    structural,
    trend,
)
from liftlab.operators.impact.campaign import CAMPAIGN_METRICS
from liftlab.operators.impact.change_points import detect_level_segments
from liftlab.operators.impact.controls import prepare_controlled_studies
from liftlab.operators.impact.local_level import LocalLevel
from liftlab.operators.impact.paths import Counterfactuals, Drawing
from liftlab.operators.impact.structural import StructuralConfig
from liftlab.operators.impact.studies import build_studies, collect_histories
from liftlab.operators.metrics.daily import daily_metrics
from liftlab.periods import Period, StudyPeriods
from liftlab.plans.defaults import CAMPAIGN_START, CAMPAIGN_STUDY, PLACEBO_START_DATES
from liftlab.plans.output import resolve_output_folder
from liftlab.sources.feed import read_events, read_table
from liftlab.sources.readings import (
    SERIES_KEYS,
    get_daily_values,
    get_all_series_daily_values,
)
from liftlab.sources.tables import publish
from liftlab.stores.requests import RequestResults

# Sampled values are unique and series are unsorted, so dictionary-encoding values and writing statistics only add cost.
_PATH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#value": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
}


def _load_metric_studies(
    spark: SparkSession, data: str, metrics: Sequence[str], periods: StudyPeriods
) -> DataFrame:
    return campaign.build_metric_studies(
        daily_metrics(read_events(spark, data), periods.span), metrics, periods
    )


def _load_histories(spark: SparkSession, data: str, period: Period | None) -> DataFrame:
    return collect_histories(
        get_daily_values(read_table(spark, data, "metric_readings"), period),
        SERIES_KEYS,
    )


def _load_studies_with_values(
    spark: SparkSession, data: str, periods: StudyPeriods
) -> DataFrame:
    return build_studies(_load_histories(spark, data, periods.span), periods)


def _load_all_series_studies(
    spark: SparkSession, data: str, periods: StudyPeriods
) -> DataFrame:
    daily_values = get_all_series_daily_values(
        read_table(spark, data, "metric_readings"), periods.span
    )
    return build_studies(collect_histories(daily_values, SERIES_KEYS), periods)


def _read_request_tables(spark: SparkSession, data: str) -> list[DataFrame]:
    return [
        read_table(spark, data, name)
        for name in ("impact_requests", "impact_controls", "metric_readings")
    ]


def campaign_impact_study(
    spark: SparkSession,
    data: str,
    metrics: Sequence[str] = CAMPAIGN_METRICS,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
    output: str | None = None,
) -> DataFrame:
    """Estimate a campaign's effect on product metrics, and whether it persisted, from the raw event log.

    Writes ``daily_metrics``, ``pre_post_series``, ``metric_correlations``, ``daily_effects``, ``summary``,
    ``report`` and ``verdicts``, and returns ``verdicts``.
    """
    tables = campaign.run_campaign_study(
        read_events(spark, data), metrics, periods, model
    )
    folder = resolve_output_folder(spark, output, "campaign_impact_study")
    return publish(folder, tables)["verdicts"]


def impact_report(
    spark: SparkSession,
    data: str,
    metrics: Sequence[str] = CAMPAIGN_METRICS,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
) -> DataFrame:
    """Put the campaign's effect on each metric into words, with a warning where an earlier trend may explain it."""
    return report.build_report(
        _load_metric_studies(spark, data, metrics, periods), model
    )


def impact_trend_adjusted(
    spark: SparkSession,
    data: str,
    metrics: Sequence[str] = CAMPAIGN_METRICS,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    alpha: float = 0.05,
) -> DataFrame:
    """Estimate the campaign's effect against each metric's earlier trend, so that growth is not taken for one."""
    return trend.estimate_trend_adjusted_effects(
        _load_metric_studies(spark, data, metrics, periods), alpha
    )


def impact_by_city(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
) -> DataFrame:
    """Estimate the campaign's effect on active users, views and likes per city."""
    studies = campaign.build_segment_studies(
        read_events(spark, data), read_table(spark, data, "feed_users"), "city", periods
    )
    return local_level.total_effects(studies, model).drop("pre_days", "post_days")


def impact_fit(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
) -> DataFrame:
    """Fit the local-level model to the pre-period of each app series, and flag series that cannot be analysed."""
    return local_level.fit(_load_all_series_studies(spark, data, periods), model)


def impact_pre_period_fit(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
) -> DataFrame:
    """Compare each series' pre-period actuals with one-step-ahead predictions, to assess forecast reliability."""
    return local_level.pre_period_fit(
        _load_studies_with_values(spark, data, periods), model
    )


def impact_forecast(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
) -> DataFrame:
    """Forecast each series' daily counterfactual, i.e. its expected value without the campaign."""
    return local_level.forecast(_load_studies_with_values(spark, data, periods), model)


def impact_daily_effects(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
) -> DataFrame:
    """Estimate daily and cumulative effects, with intervals, for each series."""
    return local_level.daily_effects(
        _load_studies_with_values(spark, data, periods), model
    ).drop(*local_level.PREDICTION)


def impact_path_band(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
    drawing: Drawing = Drawing(),
    output: str | None = None,
) -> DataFrame:
    """Compute a simultaneous post-period prediction band per series, so one outlier day is not mistaken for an effect.

    Writes the jointly sampled counterfactual ``paths`` and the ``band``, and returns ``band``.
    """
    counterfactuals = Counterfactuals(
        _load_histories(spark, data, periods.span), periods, model, drawing
    )
    tables = {"paths": counterfactuals.paths(), "band": counterfactuals.daily_band()}
    return publish(
        resolve_output_folder(spark, output, "impact_path_band"),
        tables,
        _PATH_WRITE_OPTIONS,
    )["band"]


def impact_cumulative_band(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
    drawing: Drawing = Drawing(),
) -> DataFrame:
    """Compute a cumulative band per series that is valid under daily monitoring, to detect small persistent effects."""
    band = Counterfactuals(
        _load_histories(spark, data, periods.span), periods, model, drawing
    ).cumulative_band()
    return band.withColumnRenamed("actual", "cum_actual")


def impact_summary(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
) -> DataFrame:
    """Summarise each series' average and cumulative effect, absolute and relative, with its tail probability."""
    return local_level.summary(_load_studies_with_values(spark, data, periods), model)


def impact_persistence(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
    late_days: int = 7,
) -> DataFrame:
    """Classify each series' effect as absent, short-lived or lasting."""
    return local_level.persistence(
        _load_all_series_studies(spark, data, periods), model, late_days
    )


def impact_effect_duration(
    spark: SparkSession,
    data: str,
    periods: StudyPeriods = CAMPAIGN_STUDY,
    model: LocalLevel = LocalLevel(),
    calm_days: int = 3,
) -> DataFrame:
    """Find the days on which each series left and re-entered its prediction interval."""
    return local_level.effect_duration(
        _load_studies_with_values(spark, data, periods), model, calm_days
    )


def impact_placebo_check(
    spark: SparkSession,
    data: str,
    starts: Sequence[date] = PLACEBO_START_DATES,
    model: LocalLevel = LocalLevel(),
    pre_days: int = 14,
    post_days: int = 7,
) -> DataFrame:
    """Measure the model's false positive rate on placebo start dates, when nothing was launched."""
    read_period = Period(
        min(starts) - timedelta(pre_days), max(starts) + timedelta(post_days - 1)
    )
    return local_level.placebo_check(
        _load_histories(spark, data, read_period),
        starts,
        ["metric"],
        model,
        pre_days,
        post_days,
    )


def series_level_filter(
    spark: SparkSession, data: str, step_ratio: float = 0.25
) -> DataFrame:
    """Estimate each series' latent level over its full history with a Kalman filter, allowing for missing days."""
    return levels.estimate_local_levels(_load_histories(spark, data, None), step_ratio)


def series_change_points(
    spark: SparkSession, data: str, least_days: int = 3, penalty: float = 3.0
) -> DataFrame:
    """Detect change points in each series' level, to reveal unannounced events and contaminated pre-periods."""
    return detect_level_segments(
        _load_histories(spark, data, None), least_days, penalty
    )


def level_variance_fit(
    spark: SparkSession, data: str, before: date = CAMPAIGN_START
) -> DataFrame:
    """Estimate each series' level variance, to identify where the model's default prior is too tight."""
    return levels.fit_variances(
        _load_histories(spark, data, Period(date.min, before - timedelta(1)))
    )


def impact_request_batch(
    spark: SparkSession,
    data: str,
    model: LocalLevel = LocalLevel(),
    output: str | None = None,
) -> DataFrame:
    """Process or reject each pending impact request, and return the ``request_results`` table."""
    folder = resolve_output_folder(spark, output, "impact_request_batch", model)
    results = RequestResults(spark, folder)
    results.work_off(
        read_table(spark, data, "impact_requests"),
        read_table(spark, data, "metric_readings"),
        model,
    )
    return results.read()


def impact_with_controls(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each requested effect using a ridge regression on the same metric in control apps."""
    return ridge.estimate_ridge_effects(
        prepare_controlled_studies(*_read_request_tables(spark, data))
    )


def impact_structural_model(
    spark: SparkSession, data: str, model: StructuralConfig = StructuralConfig()
) -> DataFrame:
    """Estimate each requested effect with a stochastic trend, weekly seasonality and automatic control selection."""
    return structural.estimate_structural_effects(
        prepare_controlled_studies(*_read_request_tables(spark, data)), model
    )


def impact_structural_daily_effects(
    spark: SparkSession, data: str, model: StructuralConfig = StructuralConfig()
) -> DataFrame:
    """Return the structural model's counterfactual and its daily and cumulative effects for each request."""
    return structural.estimate_structural_daily_effects(
        prepare_controlled_studies(*_read_request_tables(spark, data)), model
    )


def impact_control_inclusion(
    spark: SparkSession, data: str, model: StructuralConfig = StructuralConfig()
) -> DataFrame:
    """Compute the structural model's inclusion probability for each control app listed in a request."""
    return structural.compute_inclusion_probabilities(
        prepare_controlled_studies(*_read_request_tables(spark, data)), model
    )


def impact_model_backtest(spark: SparkSession, data: str, days: int = 7) -> DataFrame:
    """Backtest the four counterfactual models on the last days before each launch, to select one per metric."""
    return backtest.backtest(*_read_request_tables(spark, data), days)
