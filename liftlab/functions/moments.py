"""Mean, variance and correlation aggregates that avoid floating-point error on constant data."""

from liftlab.functions.expressions import literal
from liftlab.functions.ratios import ratio


def has_variation(value: str) -> str:
    """Check whether a group contains at least two distinct values."""
    return f"(min({value}) < max({value}))"


def sample_variance(value: str) -> str:
    """Return the sample variance: null for fewer than two values, exactly 0 for constants under any partitioning."""
    return f"CASE WHEN {has_variation(value)} THEN var_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def sample_moments(value: str) -> dict[str, str]:
    """Return the ``n``, ``mean`` and ``var`` aggregates of the non-null values."""
    return {
        "n": f"count({value})",
        "mean": f"avg({value})",
        "var": sample_variance(value),
    }


def partial_moments(value: str) -> dict[str, str]:
    """Return partial aggregates for one subset of a sample, to be combined by :func:`merged_moments`."""
    return {
        "n": f"count({value})",
        "total": f"sum({value})",
        "squares": f"var_pop({value}) * count({value})",
        "low": f"min({value})",
        "high": f"max({value})",
    }


def merged_moments(group_col: str, group: str) -> dict[str, str]:
    """Merge partial moments where ``group_col`` is ``group`` into ``n_<group>``, ``mean_<group>``, ``var_<group>``."""

    def filter_to_group(aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE {group_col} = {literal(group)})"

    n = filter_to_group("sum(n)")
    total = filter_to_group("sum(total)")
    between_sum_squares = f"greatest({filter_to_group('sum(try_divide(total * total, n))')} - {total} * {total} / {n}, 0)"
    variance = (
        f"({filter_to_group('sum(squares)')} + {between_sum_squares}) / ({n} - 1)"
    )
    has_distinct_values = (
        f"{filter_to_group('min(low)')} < {filter_to_group('max(high)')}"
    )
    return {
        f"n_{group}": f"coalesce({n}, 0)",
        f"mean_{group}": ratio(total, n),
        f"var_{group}": f"CASE WHEN {has_distinct_values} THEN {variance} WHEN {n} > 1 THEN 0D END",
    }


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant there."""
    x, y = f"if({y} IS NULL, NULL, {x})", f"if({x} IS NULL, NULL, {y})"
    corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"CASE WHEN {has_variation(x)} AND {has_variation(y)} THEN if(abs({corr}) > 1 - 1e-15, sign({corr}), {corr}) END"
