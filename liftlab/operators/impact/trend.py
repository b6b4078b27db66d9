"""Effect estimation against the pre-period linear trend, so that existing growth is not mistaken for an effect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.arrays import array_mean, array_sum
from liftlab.functions.distributions import student_t_critical_value
from liftlab.functions.expressions import exprs, aliased_columns
from liftlab.operators.impact.studies import get_key_columns, null_unless_ok

# Day and value, centred on their pre-period means.
_CENTRED_DAY = "(unix_date(x.day) - mean_day)"
_CENTRED_VALUE = "(x.value - mean_value)"


def with_trend(studies: DataFrame) -> DataFrame:
    """Add a least-squares linear fit of each valid study's pre-period.

    The line passes through (``mean_day``, ``mean_value``) with ``slope`` per day. ``day_squares`` and ``error_variance``
    determine its uncertainty, and ``is_trending`` is true if the absolute slope exceeds twice its standard error.
    """
    means = null_unless_ok(
        mean_day=array_mean("pre", "unix_date(x.day)"),
        mean_value=array_mean("pre.value"),
    )
    residual_squares = array_sum(
        "pre", f"pow({_CENTRED_VALUE} - slope * {_CENTRED_DAY}, 2)"
    )
    return (
        studies.withColumns(exprs(**means))
        .withColumns(exprs(day_squares=array_sum("pre", f"pow({_CENTRED_DAY}, 2)")))
        .withColumns(
            exprs(
                **null_unless_ok(
                    slope=f"{array_sum('pre', f'{_CENTRED_DAY} * {_CENTRED_VALUE}')} / day_squares"
                )
            )
        )
        .withColumns(
            exprs(
                **null_unless_ok(error_variance=f"{residual_squares} / (pre_days - 2)")
            )
        )
        .withColumns(
            exprs(
                **null_unless_ok(
                    is_trending="abs(slope) > 2 * sqrt(error_variance / day_squares)"
                )
            )
        )
    )


def estimate_trend_adjusted_effects(
    studies: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Compare each study's post-period total with the extrapolated trend, using the OLS prediction interval."""
    variance = "error_variance * (post_days + pow(post_days, 2) / pre_days + pow(reach, 2) / day_squares)"
    margin = f"{student_t_critical_value('(pre_days - 2)', alpha)} * sqrt({variance})"
    totals = null_unless_ok(
        actual="actual",
        predicted="post_days * mean_value + slope * reach",
        margin=margin,
    )
    bounds = aliased_columns(
        predicted_lower="predicted - margin", predicted_upper="predicted + margin"
    )
    return (
        with_trend(studies)
        .withColumns(exprs(reach=array_sum("post", _CENTRED_DAY)))
        .withColumns(exprs(**totals))
        .select(
            *get_key_columns(studies), "status", "slope", "actual", "predicted", *bounds
        )
        .withColumns(exprs(effect="actual - predicted"))
    )
