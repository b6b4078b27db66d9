"""Plain-language summaries of study results for non-technical readers."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, literal, aliased_columns
from liftlab.functions.ratios import percentage
from liftlab.operators.impact.local_level import LocalLevel, with_total
from liftlab.operators.impact.studies import (
    EFFECT_EXPRS,
    IS_OK,
    FAILURE_REASONS,
    get_key_columns,
)
from liftlab.operators.impact.trend import with_trend

_FINDINGS_TEMPLATE = (
    "Over the {days} observed days from {start} on, {subject} summed to {actual}, against {predicted} expected without "
    "the campaign. That is {direction} of {size}{share}, with a {level}% interval from {lower} to {upper}. "
    "{conclusion}{warning}"
)
_SIGNIFICANT_TEXT = "The interval excludes zero, so the effect is significant."
_NOT_SIGNIFICANT_TEXT = "The interval includes zero, so the effect is not significant."
_TREND_WARNING_TEMPLATE = " Warning: it was already {moving} by {slope} a day, and that earlier trend may explain or hide the effect."
_NO_ESTIMATE_TEMPLATE = "There is no estimate for {subject}, because {reason}."

_EXCLUDES_ZERO = "(effect_lower > 0 OR effect_upper < 0)"


def _template_expr(template: str, **field_exprs: str) -> str:
    """Build a SQL expression that renders ``template``, filling each placeholder from ``field_exprs``."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts += (
            [literal(text), f"string({field_exprs[field]})"]
            if field
            else [literal(text)]
        )
    return f"concat_ws('', {', '.join(parts)})"


def _format_number_expr(value: str) -> str:
    """Build a SQL expression that formats a number with at least four significant digits."""
    return f"format_number({value}, int(greatest(3 - floor(log10(abs({value}))), 0)))"


def _findings_expr(subject: str, alpha: float) -> str:
    relative_effect = _template_expr(
        " ({percent}%)",
        percent=f"format_number({percentage('abs(effect)', 'abs(total.mean)')}, 1)",
    )
    warning = _template_expr(
        _TREND_WARNING_TEMPLATE,
        moving="if(slope < 0, 'falling', 'rising')",
        slope=_format_number_expr("abs(slope)"),
    )
    return _template_expr(
        _FINDINGS_TEMPLATE,
        days="post_days",
        start="post_first",
        subject=subject,
        actual=_format_number_expr("actual"),
        predicted=_format_number_expr("total.mean"),
        direction="if(effect < 0, 'a decrease', 'an increase')",
        size=_format_number_expr("abs(effect)"),
        share=f"if(total.mean = 0, '', {relative_effect})",
        level=literal(f"{100 * (1 - alpha):g}"),
        lower=_format_number_expr("effect_lower"),
        upper=_format_number_expr("effect_upper"),
        conclusion=f"if({_EXCLUDES_ZERO}, {literal(_SIGNIFICANT_TEXT)}, {literal(_NOT_SIGNIFICANT_TEXT)})",
        warning=f"if(is_trending, {warning}, '')",
    )


def _no_estimate_expr(subject: str) -> str:
    when_clauses = " ".join(
        f"WHEN {literal(status)} THEN {literal(failure.reason)}"
        for status, failure in FAILURE_REASONS.items()
    )
    return _template_expr(
        _NO_ESTIMATE_TEMPLATE, subject=subject, reason=f"CASE status {when_clauses} END"
    )


def build_report(studies: DataFrame, model: LocalLevel = LocalLevel()) -> DataFrame:
    """Return each study's effect, interval, significance and pre-period slope, with a text summary in ``report``.

    The report warns about a pre-existing trend, which a flat forecast would mistake for an effect. For an invalid
    study it explains why there is no estimate.
    """
    keys = get_key_columns(studies)
    subject = "concat_ws(' / ', " + ", ".join(f"string({key})" for key in keys) + ")"
    report_columns = aliased_columns(
        significant=_EXCLUDES_ZERO,
        pre_slope="slope",
        trend_warning="is_trending",
        report=f"if({IS_OK}, {_findings_expr(subject, model.alpha)}, {_no_estimate_expr(subject)})",
    )
    estimates = with_total(with_trend(studies), model).withColumns(
        exprs(**EFFECT_EXPRS)
    )
    return estimates.select(*keys, "status", "actual", *EFFECT_EXPRS, *report_columns)
