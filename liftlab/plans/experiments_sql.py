"""DuckDB reference queries for the exact results of :mod:`liftlab.plans.experiments` with default arguments."""

from liftlab.plans.shared_sql import (
    EVENTS,
    LIKES_VIEWS_AND_CTR,
    STUDENT_T_P_VALUE,
    chi_square_p_value_sql,
    moments_sql,
    welch_test_sql,
)

_ARM_FILTERS = {"control": "arm = 'control'", "test": "arm = 'test'"}

MEMBERS = """
SELECT experiment_id, arm, user_id, first_day, last_day, min(assigned_at) AS assigned_at
FROM assignments JOIN experiments USING (experiment_id)
WHERE arm IN ('control', 'test')
GROUP BY ALL
"""

_COUNTED_ACTIONS = f"""
SELECT m.*, e.day, e.action
FROM ({MEMBERS}) m
LEFT JOIN {EVENTS} e
    ON e.user_id = m.user_id AND time >= assigned_at AND day BETWEEN first_day AND coalesce(last_day, DATE 'infinity')
"""

EXPERIMENT_BALANCE = f"""
WITH sizes AS (
    SELECT experiment_id, if(test_share > 0 AND test_share < 1, test_share, NULL) AS planned,
        count(user_id) FILTER (arm = 'control') AS control_users, count(user_id) FILTER (arm = 'test') AS test_users,
        count(user_id) - count(DISTINCT user_id) AS both_users, nullif(count(user_id), 0) AS n
    FROM experiments LEFT JOIN ({MEMBERS}) USING (experiment_id)
    GROUP BY experiment_id, test_share
)
SELECT experiment_id, control_users, test_users, both_users, 100 * test_users / n AS test_pct,
    (test_users - n * planned) ** 2 / (n * planned * (1 - planned)) AS chi2,
    {chi_square_p_value_sql("chi2", "1")} AS p_value, p_value <= 0.05 AS mismatch
FROM sizes
"""

EXPERIMENT_OVERLAP = f"""
WITH arms AS (
    SELECT experiment_id, user_id, min(arm) = 'test' AS tested FROM ({MEMBERS}) GROUP BY ALL HAVING count(*) = 1
)
SELECT *, {chi_square_p_value_sql("chi2", "1")} AS p_value
FROM (
    SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b,
        count(*) FILTER (NOT a.tested AND NOT b.tested) AS both_control,
        count(*) FILTER (a.tested AND NOT b.tested) AS a_test_only,
        count(*) FILTER (NOT a.tested AND b.tested) AS b_test_only,
        count(*) FILTER (a.tested AND b.tested) AS both_test,
        CASE WHEN count(DISTINCT a.tested) = 2 AND count(DISTINCT b.tested) = 2
            THEN count(*) * corr(CAST(a.tested AS INT), CAST(b.tested AS INT)) ** 2 END AS chi2
    FROM arms a JOIN arms b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id
    GROUP BY ALL
)
"""

EXPERIMENT_USER_METRICS = f"""
SELECT experiment_id, arm, user_id, assigned_at, {LIKES_VIEWS_AND_CTR} FROM ({_COUNTED_ACTIONS}) GROUP BY ALL
"""

_METRIC_MOMENTS = f"""
SELECT experiment_id, metric, {moments_sql("value", **_ARM_FILTERS)}
FROM (
    SELECT experiment_id, arm, unnest(['likes', 'views', 'ctr']) AS metric, unnest([likes, views, ctr]) AS value
    FROM experiments LEFT JOIN ({EXPERIMENT_USER_METRICS}) USING (experiment_id)
)
GROUP BY ALL
"""

EXPERIMENT_SCORECARD = f"""
SELECT experiment_id, metric, n_control, n_test, mean_control, mean_test,
    100 * (mean_test / nullif(mean_control, 0) - 1) AS lift_pct, t, df, p_value,
    coalesce(p_value <= 0.05, false) AS significant
FROM {welch_test_sql(_METRIC_MOMENTS, "test", "control")}
"""


def _pooled_ctr_sql(arm: str) -> str:
    """Return SQL for an arm's active user count, pooled CTR, and delta-method CTR variance times the user count."""
    return f"""
    SELECT experiment_id, if(sum(views) > 0, count(*), 0) AS n_{arm}, sum(likes) / nullif(sum(views), 0) AS mean_{arm},
        (var_samp(likes) - 2 * mean_{arm} * covar_samp(likes, views) + mean_{arm} ** 2 * var_samp(views))
            / avg(views) ** 2 * CAST(min(ctr) < max(ctr) OR min(views) = 0 AS INT) AS var_{arm}
    FROM ({EXPERIMENT_USER_METRICS})
    WHERE arm = '{arm}' AND likes + views > 0
    GROUP BY experiment_id"""


_POOLED_ARMS = f"FROM ({_pooled_ctr_sql('control')}) FULL JOIN ({_pooled_ctr_sql('test')}) USING (experiment_id)"

EXPERIMENT_POOLED_CTR = f"""
SELECT experiment_id, coalesce(n_control, 0) AS n_control, coalesce(n_test, 0) AS n_test,
    mean_control AS ctr_control, mean_test AS ctr_test, t, df, p_value
FROM {welch_test_sql(_POOLED_ARMS, "test", "control")}
"""

_SEGMENT_MOMENTS = f"""
SELECT experiment_id, attribute, coalesce(value, 'unknown') AS segment, {moments_sql("ctr", **_ARM_FILTERS)}
FROM (
    SELECT experiment_id, arm, ctr, unnest(['platform', 'channel']) AS attribute, unnest([platform, channel]) AS value
    FROM ({EXPERIMENT_USER_METRICS}) LEFT JOIN feed_users USING (user_id)
    WHERE views > 0
)
GROUP BY ALL
"""

EXPERIMENT_SEGMENT_EFFECTS = f"""
WITH ranked AS (
    SELECT *, count(p_value) OVER (PARTITION BY experiment_id) AS tests,
        row_number() OVER (PARTITION BY experiment_id ORDER BY p_value NULLS LAST) AS place
    FROM {welch_test_sql(_SEGMENT_MOMENTS, "test", "control")}
),
stepped AS (
    SELECT *, max((tests - place + 1) * p_value) OVER (PARTITION BY experiment_id ORDER BY place) AS bound FROM ranked
)
SELECT experiment_id, attribute, segment, n_control, n_test, mean_control, mean_test,
    100 * (mean_test / nullif(mean_control, 0) - 1) AS lift_pct, t, df, p_value,
    CASE WHEN place <= tests THEN least(bound, 1) END AS p_adjusted, coalesce(p_adjusted <= 0.05, false) AS significant
FROM stepped
"""

_NOVELTY_MOMENTS = f"""
WITH rates AS (
    SELECT experiment_id, arm, user_id, day - greatest(CAST(assigned_at AS DATE), first_day) < 3 AS is_early,
        {LIKES_VIEWS_AND_CTR}
    FROM ({_COUNTED_ACTIONS})
    GROUP BY ALL
)
SELECT experiment_id, {moments_sql("round(late.ctr - early.ctr, 12)", **_ARM_FILTERS)},
    avg(early.ctr) FILTER (arm = 'test') - avg(early.ctr) FILTER (arm = 'control') AS early_effect,
    avg(late.ctr) FILTER (arm = 'test') - avg(late.ctr) FILTER (arm = 'control') AS late_effect
FROM rates early JOIN rates late USING (experiment_id, arm, user_id)
WHERE early.is_early AND NOT late.is_early AND early.views > 0 AND late.views > 0
GROUP BY ALL
"""

EXPERIMENT_NOVELTY_CHECK = f"""
SELECT experiment_id, n_control, n_test, early_effect, late_effect, t, df, p_value,
    coalesce(p_value <= 0.05 AND (late_effect - early_effect) * early_effect < 0, false) AS fades
FROM {welch_test_sql(_NOVELTY_MOMENTS, "test", "control")}
"""

_CUMULATIVE_MOMENTS = f"""
WITH counted AS ({_COUNTED_ACTIONS}),
rates AS (
    SELECT experiment_id, report.day, arm, user_id, {LIKES_VIEWS_AND_CTR}
    FROM (SELECT DISTINCT experiment_id, day FROM counted WHERE action = 'view') report
    JOIN counted USING (experiment_id)
    WHERE counted.day <= report.day
    GROUP BY ALL
)
SELECT experiment_id, day, {moments_sql("ctr", **_ARM_FILTERS)} FROM rates GROUP BY ALL
"""

EXPERIMENT_DAILY_PROGRESS = f"""
SELECT experiment_id, day, n_control, n_test, mean_control, mean_test, t, df, p_value
FROM {welch_test_sql(_CUMULATIVE_MOMENTS, "test", "control")}
"""

EXPERIMENT_SEQUENTIAL_TEST = f"""
WITH ratios AS (
    SELECT experiment_id, day, n_control, n_test, mean_test - mean_control AS effect, t, df,
        (df + 1) / 2 * ln((df + t ** 2) / (df + t ** 2 / (1 + g))) - ln(1 + g) / 2 AS log_ratio
    FROM (SELECT *, n_control * n_test / (n_control + n_test) / 100 AS g FROM ({EXPERIMENT_DAILY_PROGRESS}))
)
SELECT *, least(1, min(exp(-log_ratio)) OVER (PARTITION BY experiment_id ORDER BY day)) AS sequential_p,
    sequential_p <= 0.05 AS can_stop
FROM ratios
"""

EXPERIMENT_DETECTABLE_LIFT = f"""
WITH earlier AS (
    SELECT experiment_id, m.user_id, {LIKES_VIEWS_AND_CTR}
    FROM (SELECT DISTINCT experiment_id, user_id, first_day FROM ({MEMBERS})) m
    LEFT JOIN {EVENTS} e ON e.user_id = m.user_id AND day >= first_day - 7 AND day < first_day
    GROUP BY ALL
)
SELECT experiment_id, metric, count(value) AS users, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_sd,
    CASE WHEN min(value) < max(value) AND test_share > 0 AND test_share < 1
        THEN 2.801585 * baseline_sd / sqrt(users * test_share * (1 - test_share)) END AS detectable_effect,
    100 * detectable_effect / baseline_mean AS detectable_lift_pct
FROM (
    SELECT experiment_id, test_share, unnest(['likes', 'views', 'ctr']) AS metric, unnest([likes, views, ctr]) AS value
    FROM experiments LEFT JOIN earlier USING (experiment_id)
)
GROUP BY experiment_id, metric, test_share
"""

_CUPED_MOMENTS = f"""
WITH users AS (
    SELECT experiment_id, arm, views AS y, (
        SELECT count(*) FROM {EVENTS} e
        WHERE e.user_id = m.user_id AND action = 'view' AND first_day - day BETWEEN 1 AND 7
    ) AS x
    FROM ({EXPERIMENT_USER_METRICS}) m JOIN experiments USING (experiment_id)
),
slopes AS (SELECT experiment_id, if(min(x) < max(x), covar_pop(x, y) / var_pop(x), 0) AS theta FROM users GROUP BY ALL)
SELECT experiment_id, theta, {moments_sql("y - theta * x", **_ARM_FILTERS)},
    avg(y) FILTER (arm = 'test') - avg(y) FILTER (arm = 'control') AS raw_effect,
    if(min(y) < max(y), var_samp(y - theta * x) / var_samp(y), NULL) AS variance_ratio
FROM users JOIN slopes USING (experiment_id)
GROUP BY ALL
"""

PRE_PERIOD_ADJUSTED_TEST = f"""
SELECT experiment_id, n_control, n_test, theta, raw_effect, mean_test - mean_control AS effect, t, df, p_value,
    variance_ratio
FROM {welch_test_sql(_CUPED_MOMENTS, "test", "control")}
WHERE n_control > 1 AND n_test > 1
"""

# Cells of the 2x2 design for a pair of experiments, keyed by arm initials (c = control, t = test).
_CELL_FILTERS = {cell: f"cell = '{cell}'" for cell in ("cc", "tc", "ct", "tt")}

EXPERIMENT_INTERACTIONS = f"""
WITH members AS (FROM ({MEMBERS}) QUALIFY count(*) OVER (PARTITION BY experiment_id, user_id) = 1),
counted AS MATERIALIZED (
    SELECT event, experiment_id, left(arm, 1) AS arm, user_id, action
    FROM members JOIN (SELECT *, row_number() OVER () AS event FROM {EVENTS}) USING (user_id)
    WHERE time >= assigned_at AND day BETWEEN first_day AND coalesce(last_day, DATE 'infinity')
),
shared AS (
    SELECT experiment_a, experiment_b, cell, user_id, {LIKES_VIEWS_AND_CTR}
    FROM (
        SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, a.arm || b.arm AS cell,
            a.user_id, a.action
        FROM counted a JOIN counted b ON a.event = b.event AND a.experiment_id < b.experiment_id
    )
    GROUP BY ALL
),
tests AS (
    SELECT *, mean_tt + mean_cc - mean_tc - mean_ct AS interaction,
        {" + ".join(f"var_{cell} / n_{cell}" for cell in _CELL_FILTERS)} AS error,
        interaction / nullif(sqrt(error), 0) AS t,
        error ** 2 / nullif({" + ".join(f"(var_{c} / n_{c}) ** 2 / (n_{c} - 1)" for c in _CELL_FILTERS)}, 0) AS df,
        {STUDENT_T_P_VALUE}
    FROM (SELECT experiment_a, experiment_b, {moments_sql("ctr", **_CELL_FILTERS)} FROM shared WHERE views > 0 GROUP BY ALL)
)
SELECT experiment_a, experiment_b, n_cc AS both_control, n_tc AS a_test_only, n_ct AS b_test_only, n_tt AS both_test,
    interaction, t, df, p_value,
    CASE WHEN p_value IS NOT NULL THEN least(p_value * count(p_value) OVER (), 1) END AS p_adjusted
FROM tests
"""
