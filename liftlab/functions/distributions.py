"""Special functions and tail probabilities for test statistics.

Spark SQL has no built-ins for these, but it bundles Apache Commons Math and can call its static methods. Spark treats
such calls as non-deterministic, so use these expressions in a projection, not in an aggregate or a join condition.
"""

from liftlab.functions.expressions import literal

_BISECTION_ITERATIONS = 52


def _call_special_function(class_name: str, method: str, *arguments: str) -> str:
    double_args = ", ".join(f"double({argument})" for argument in arguments)
    return f"double(try_reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args}))"


def log_gamma(x: str, derivative: int = 0) -> str:
    """Return the log-gamma function, or its first (digamma) or second (trigamma) derivative."""
    return _call_special_function(
        "Gamma", ("logGamma", "digamma", "trigamma")[derivative], x
    )


def approx_normal_cdf(z: str) -> str:
    """Approximate the standard normal CDF to within 0.00015 (Page, 1977). Pure arithmetic, so usable anywhere."""
    return f"(1 / (1 + exp(-({z}) * (1.5976D + 0.070566D * ({z}) * ({z})))))"


def student_t_two_sided_p_value(t: str, df: str) -> str:
    """Return the two-sided p-value of ``t`` under Student's t-distribution with ``df`` degrees of freedom."""
    t_squared, half_df = f"pow({t}, 2)", f"({df}) / 2"
    # For large df, df / (df + t^2) rounds to 1 near t = 0, so use the complement there.
    central_prob = _call_special_function(
        "Beta",
        "regularizedBeta",
        f"try_divide({t_squared}, {df} + {t_squared})",
        "0.5",
        half_df,
    )
    tail_prob = _call_special_function(
        "Beta",
        "regularizedBeta",
        f"try_divide({df}, {df} + {t_squared})",
        half_df,
        "0.5",
    )
    return f"CASE WHEN {t_squared} < 1 THEN 1 - {central_prob} WHEN {t_squared} >= 1 THEN {tail_prob} END"


def student_t_critical_value(df: str, alpha: float) -> str:
    """Return the two-sided critical ``t`` value at significance level ``alpha``, by bisection on ``atan(t)``."""
    midpoint = "(angle + pi() / 2 / pow(2, halving))"
    next_angle = f"if({student_t_two_sided_p_value(f'tan({midpoint})', df)} > {literal(alpha)}, {midpoint}, angle)"
    return f"if({df} > 0, tan(aggregate(sequence(1, {_BISECTION_ITERATIONS}), 0D, (angle, halving) -> {next_angle})), NULL)"


def chi_square_p_value(statistic: str, df: str) -> str:
    """Return the upper-tail p-value of a chi-square ``statistic`` with ``df`` degrees of freedom."""
    tail_prob = _call_special_function(
        "Gamma", "regularizedGammaQ", f"({df}) / 2", f"({statistic}) / 2"
    )
    return f"if(({statistic}) IS NULL, NULL, {tail_prob})"
