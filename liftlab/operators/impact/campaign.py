"""A campaign's effect on the product's own metrics, from the raw event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import aliased_columns, add_placeholder_rows
from liftlab.functions.ratios import ratio
from liftlab.operators.impact.local_level import (
    LocalLevel,
    daily_effects,
    summary,
    with_verdict,
)
from liftlab.operators.impact.report import build_report
from liftlab.operators.impact.studies import (
    EFFECT_EXPRS,
    PREDICTION,
    build_studies,
    collect_histories,
    get_key_columns,
    zero_fill_histories,
)
from liftlab.operators.metrics.daily import (
    DAILY_METRICS,
    aggregate_daily_activity,
    daily_metrics,
    user_days,
)
from liftlab.operators.metrics.series import (
    unpivot_metrics,
    compute_correlation_matrix,
    label_periods,
)
from liftlab.operators.metrics.users import with_profile
from liftlab.periods import Period, StudyPeriods
from liftlab.scratch import checkpoint

CAMPAIGN_METRICS = ("views", "new_posts", "ctr", "dau", "avg_views", "avg_likes")


def build_metric_studies(
    daily: DataFrame, metrics: Sequence[str], periods: StudyPeriods
) -> DataFrame:
    """One study per listed column of a daily table, even for one without values."""
    unknown = sorted(set(metrics) - set(DAILY_METRICS))
    if unknown or not metrics:
        raise ValueError(
            f"choose metrics from {', '.join(DAILY_METRICS)}, not {unknown}"
        )
    metrics = list(dict.fromkeys(metrics))
    series = add_placeholder_rows(unpivot_metrics(daily, metrics), "metric", metrics)
    return build_studies(collect_histories(series, ["metric"]), periods)


def build_segment_studies(
    events: DataFrame, profiles: DataFrame, attribute: str, periods: StudyPeriods
) -> DataFrame:
    """Studies of ``dau``, ``views`` and ``likes`` for every value of a profile attribute. A quiet day counts as 0."""
    days = user_days(events, periods.span).filter(
        f"{periods.pre.covers()} OR {periods.post.covers()}"
    )
    activity = aggregate_daily_activity(
        with_profile(days, profiles, [attribute]), [attribute]
    )
    series = unpivot_metrics(activity, ["dau", "views", "likes"], [attribute, "day"])
    return build_studies(
        zero_fill_histories(
            collect_histories(series, [attribute, "metric"]), periods.span
        ),
        periods,
    )


def compute_verdicts(studies: DataFrame, model: LocalLevel = LocalLevel()) -> DataFrame:
    """One row per study: its total and its last week against their predictions, and whether the effect lasted."""
    figures = aliased_columns(
        **PREDICTION,
        effect=EFFECT_EXPRS["effect"],
        relative_effect=ratio(EFFECT_EXPRS["effect"], "total.mean"),
        p_value="total.tail",
        late_actual="coalesce(late_actual, 0)",
        late_lower="if(total IS NULL, NULL, coalesce(late.lower, 0))",
        late_upper="if(total IS NULL, NULL, coalesce(late.upper, 0))",
    )
    return with_verdict(studies, model).select(
        *get_key_columns(studies), "status", "post_days", "actual", *figures, "verdict"
    )


def run_campaign_study(
    events: DataFrame,
    metrics: Sequence[str],
    periods: StudyPeriods,
    model: LocalLevel = LocalLevel(),
) -> dict[str, DataFrame]:
    """Everything that is reported on a campaign, by table name. The log is reduced once, to the daily table.

    The campaign starts with the post-period. Its first week is shown against the week before, and the two share that
    first day so that their lines join up in a chart.
    """
    daily = checkpoint(daily_metrics(events, periods.span))
    studies = checkpoint(build_metric_studies(daily, metrics, periods))
    weeks = {
        "pre": Period.ending(periods.post.first, 8),
        "post": Period.starting(periods.post.first, 7),
    }
    return {
        "daily_metrics": daily,
        "pre_post_series": label_periods(unpivot_metrics(daily, DAILY_METRICS), weeks),
        "metric_correlations": compute_correlation_matrix(daily, DAILY_METRICS),
        "daily_effects": daily_effects(studies, model),
        "summary": summary(studies, model),
        "report": build_report(studies, model),
        "verdicts": compute_verdicts(studies, model),
    }
