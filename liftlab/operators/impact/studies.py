"""Build studies, the input to every impact model: one row per series and pre/post period pair."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftlab.functions.arrays import array_sum, array_has_variation
from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    over_clause,
    struct,
)
from liftlab.operators.skew import prefilter_by_keys, salted_join, spread
from liftlab.periods import Period, StudyPeriods
from liftlab.sources.readings import SERIES_KEYS, get_all_series_daily_values

IS_OK = "(status = 'ok')"
PERIOD_COLUMNS = ("pre_first", "pre_last", "post_first", "post_last")
STUDY_COLUMNS = (
    *PERIOD_COLUMNS,
    "pre",
    "post",
    "status",
    "pre_days",
    "post_days",
    "actual",
)

# Output columns derived from a study's `actual` and from `total`, the struct holding the model's prediction of it.
PREDICTION = {
    "predicted": "total.mean",
    "predicted_lower": "total.lower",
    "predicted_upper": "total.upper",
}
EFFECT_EXPRS = {
    "effect": "actual - total.mean",
    "effect_lower": "actual - total.upper",
    "effect_upper": "actual - total.lower",
}


class FailureReason(NamedTuple):
    """A SQL condition that marks a study as invalid, with a human-readable reason."""

    condition: str
    reason: str


# Keyed by status, in evaluation order.
FAILURE_REASONS = {
    "bad_periods": FailureReason(
        "NOT coalesce(pre_first <= pre_last AND pre_last < post_first AND post_first <= post_last, false)",
        "its periods are open, reversed or overlapping",
    ),
    "no_series": FailureReason("pre IS NULL", "no readings exist for it"),
    "short": FailureReason(
        "size(pre) < 3", "it has fewer than three values in the pre-period"
    ),
    "constant": FailureReason(
        f"NOT {array_has_variation('pre.value')}",
        "its values in the pre-period are all equal",
    ),
    "no_post": FailureReason("size(post) = 0", "it has no value in the post-period"),
}


def collect_histories(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's (day, value) pairs into a sorted ``history`` array, which is empty if all values are null.

    ``series`` must have at most one value per key and day, so that the array size is bounded by the number of days.
    """
    history_expr = (
        f"sort_array(collect_list(if(value IS NULL, NULL, {struct('day', 'value')})))"
    )
    return (
        spread(series.select(*keys, "day", "value"), *keys)
        .groupBy(*keys)
        .agg(*aliased_columns(history=history_expr))
    )


def fill_missing_days_expr(
    points: str, first_day: str, last_day: str, fill_value: str = "NULL"
) -> str:
    """Build a SQL expression that reindexes a (day, value) array to a date range, filling gaps with ``fill_value``."""
    value = f"coalesce(try_element_at(known, day), {fill_value})"
    filled_points = f"transform(sequence({first_day}, {last_day}), day -> {struct('day', value=value)})"
    # The single-element array binds the map to a lambda variable, so it is built once rather than once per day.
    return f"transform(array(map_from_entries({points})), known -> {filled_points})[0]"


def zero_fill_histories(histories: DataFrame, period: Period) -> DataFrame:
    """Reindex count histories to ``period``, filling missing days with 0."""
    return histories.withColumn(
        "history",
        expr(
            fill_missing_days_expr(
                "history", literal(period.first), literal(period.last), "0"
            )
        ),
    )


def period_literals(periods: StudyPeriods) -> dict[str, str]:
    """Return the four period boundary dates as SQL literals, keyed by column name."""
    dates = (periods.pre.first, periods.pre.last, periods.post.first, periods.post.last)
    return dict(zip(PERIOD_COLUMNS, map(literal, dates)))


def build_studies(
    histories: DataFrame, periods: StudyPeriods | None = None
) -> DataFrame:
    """Split each ``history`` into ``pre`` and ``post``, using ``periods`` if given or else the row's period columns.

    ``status`` is ``ok`` or names the first failed check, so one invalid series never fails the whole job. ``pre_days``
    and ``post_days`` count the values in each period, and ``actual`` is the post-period total.
    """
    if periods:
        histories = histories.withColumns(exprs(**period_literals(periods)))
    period_slices = {
        part: f"filter(history, x -> x.day >= {part}_first AND x.day <= {part}_last)"
        for part in ("pre", "post")
    }
    when_clauses = " ".join(
        f"WHEN {failure.condition} THEN '{status}'"
        for status, failure in FAILURE_REASONS.items()
    )
    summary_columns = exprs(
        status=f"CASE {when_clauses} ELSE 'ok' END",
        pre_days="bigint(array_size(pre))",
        post_days="bigint(array_size(post))",
        actual=array_sum("post.value"),
    )
    return (
        histories.withColumns(exprs(**period_slices))
        .drop("history")
        .withColumns(summary_columns)
    )


def get_key_columns(studies: DataFrame) -> list[str]:
    """Return the columns that identify a study."""
    return [column for column in studies.columns if column not in STUDY_COLUMNS]


def null_unless_ok(**expressions: str) -> dict[str, str]:
    """Wrap each SQL expression so that it evaluates to null unless the study's status is ``ok``."""
    return {
        name: f"if({IS_OK}, {expression}, NULL)"
        for name, expression in expressions.items()
    }


def explode_daily_effects(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the daily (``total``) and cumulative (``so_far``) prediction arrays into one row per ``post`` day."""
    actuals = exprs(
        day="post.day",
        actual="post.value",
        cum_actual=f"sum(post.value) {over_clause(keys, 'post.day')}",
    )
    daily = predictions.select(
        *keys, expr("inline(arrays_zip(post, total, so_far))")
    ).withColumns(actuals)
    cumulative = aliased_columns(
        cum_effect="cum_actual - so_far.mean",
        cum_lower="cum_actual - so_far.upper",
        cum_upper="cum_actual - so_far.lower",
    )
    return daily.select(
        *keys,
        "day",
        "actual",
        "cum_actual",
        *aliased_columns(**PREDICTION, **EFFECT_EXPRS),
        *cumulative,
    )


def collect_series_histories(
    readings: DataFrame, requested_series: DataFrame
) -> DataFrame:
    """Collect the full history of each series in ``requested_series``. The prefilter may let other series through."""
    return collect_histories(
        get_all_series_daily_values(
            prefilter_by_keys(readings, requested_series, SERIES_KEYS)
        ),
        SERIES_KEYS,
    )


def build_request_studies(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Build one study per request from its own periods and the matching series history, if any."""
    request_periods = requests.select("request_id", *SERIES_KEYS, *PERIOD_COLUMNS)
    return build_studies(
        spread(
            salted_join(request_periods, histories, SERIES_KEYS, "left"), "request_id"
        )
    )
