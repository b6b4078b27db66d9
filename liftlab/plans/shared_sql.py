"""DuckDB SQL fragments shared by the reference queries. They favour obvious correctness over performance."""

from liftlab.periods import Period

EVENTS = "(SELECT *, CAST(time AS DATE) AS day FROM feed_actions)"

LIKES = "count(*) FILTER (action = 'like')"
VIEWS = "count(*) FILTER (action = 'view')"
LIKES_AND_VIEWS = f"{LIKES} AS likes, {VIEWS} AS views"
LIKES_VIEWS_AND_CTR = f"{LIKES_AND_VIEWS}, {LIKES} / nullif({VIEWS}, 0) AS ctr"

DAILY_ACTIVITY_AGGS = f"""
    count(DISTINCT user_id) AS dau, {LIKES_AND_VIEWS},
    round_even({LIKES} / nullif({VIEWS}, 0) * 1000, 0) / 1000 AS ctr,
    round_even({LIKES} / nullif(count(DISTINCT user_id), 0) * 1000, 0) / 1000 AS avg_likes,
    round_even({VIEWS} / nullif(count(DISTINCT user_id), 0) * 1000, 0) / 1000 AS avg_views
"""

# The Friday on or before `day`.
WEEK_START = "(day - CAST((isodow(day) + 2) % 7 AS INT))"

SERIES_VALUES = """
SELECT app_id, metric, day, value, reported_at
FROM metric_readings
WHERE isfinite(value)
QUALIFY row_number() OVER (PARTITION BY app_id, metric, day ORDER BY reported_at DESC, value DESC) = 1
"""

# Computes the two-sided `p_value` from `t` and `df` by integrating the Student's t density with Simpson's rule.
STUDENT_T_P_VALUE = """
    atan(abs(t) / sqrt(df)) / 2000 AS step,
    abs(1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * step / 3 * list_sum(
        [CASE WHEN i IN (0, 2000) THEN 1 ELSE 2 + i % 2 * 2 END * cos(i * step) ** (df - 1) FOR i IN range(2001)]
    )) AS p_value
"""


def in_period_sql(period: Period, date_col: str = "day") -> str:
    """Return a predicate that checks whether ``date_col`` falls within ``period``, bounds included."""
    return f"{date_col} BETWEEN DATE '{period.first}' AND DATE '{period.last}'"


def moments_sql(value: str, **sides: str) -> str:
    """Return the aggregates ``n_<side>``, ``mean_<side>`` and ``var_<side>`` of ``value`` for each side's condition."""
    side_exprs = {
        side: f"CASE WHEN {condition} THEN {value} END"
        for side, condition in sides.items()
    }
    return ", ".join(
        [f"count({x}) AS n_{side}" for side, x in side_exprs.items()]
        + [f"avg({x}) AS mean_{side}" for side, x in side_exprs.items()]
        + [
            f"var_samp({x}) * CAST(min({x}) < max({x}) AS INT) AS var_{side}"
            for side, x in side_exprs.items()
        ]
    )


def correlation_sql(x: str, y: str) -> str:
    """Return the aggregates ``days`` and ``corr`` over the rows where both ``x`` and ``y`` are non-null."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1"
    return f"count(*) {non_null_filter} AS days, CASE WHEN {has_variance} THEN corr({x}, {y}) END AS corr"


def welch_test_sql(moments_query: str, a: str = "a", b: str = "b") -> str:
    """Return a subquery that adds the Welch's t-test columns ``t``, ``df`` and ``p_value`` to ``moments_query``."""
    return f"""(
    SELECT *,
        var_{a} / n_{a} + var_{b} / n_{b} AS error,
        (mean_{a} - mean_{b}) / nullif(sqrt(error), 0) AS t,
        error ** 2 / nullif((var_{a} / n_{a}) ** 2 / (n_{a} - 1) + (var_{b} / n_{b}) ** 2 / (n_{b} - 1), 0) AS df,
        {STUDENT_T_P_VALUE}
    FROM ({moments_query})
)"""


def chi_square_p_value_sql(statistic: str, df: str) -> str:
    """Return an expression for the chi-square upper-tail probability: 1 minus the lower incomplete gamma series."""
    term = f"exp(({df} / 2 + k) * ln({statistic} / 2 + 1e-300) - {statistic} / 2 - lgamma({df} / 2 + k + 1))"
    return (
        f"abs(1 - list_sum([{term} FOR k IN range(CAST({statistic} AS BIGINT) + 200)]))"
    )
