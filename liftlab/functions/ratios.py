"""Ratios of counts. Division by zero returns null instead of an error or infinity."""


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double."""
    return f"try_divide(double({numerator}), {denominator})"


def rounded_ratio(numerator: str, denominator: str, decimals: int = 3) -> str:
    """Round the quotient by scaling it, rounding half to even and scaling back.

    This matches how dashboards built on NumPy or a column store round doubles. ``round`` and ``bround`` convert to
    decimal first and break some ties differently.
    """
    return f"(rint({ratio(numerator, denominator)} * {10**decimals}) / {10**decimals})"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(f"100D * ({part})", total)


def percent_change(before: str, after: str) -> str:
    """Return the percent change from ``before`` to ``after``."""
    return f"(100 * ({ratio(after, before)} - 1))"
