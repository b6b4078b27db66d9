"""DuckDB reference queries for the jobs in :mod:`liftlab.plans.splits` with exact results, using default arguments."""

from liftlab.plans.defaults import SPLIT_WEEK, TESTED_GROUPS
from liftlab.plans.shared_sql import (
    EVENTS,
    LIKES_VIEWS_AND_CTR,
    WEEK_START,
    chi_square_p_value_sql,
    in_period_sql,
    moments_sql,
    welch_test_sql,
)

IN_A, IN_B = (f"exp_group = {group}" for group in TESTED_GROUPS)

ALL_GROUPS_USER_CTR = f"""
SELECT user_id, exp_group, {LIKES_VIEWS_AND_CTR}
FROM {EVENTS}
WHERE user_id IS NOT NULL AND exp_group IS NOT NULL AND {in_period_sql(SPLIT_WEEK)}
GROUP BY ALL
"""

USER_CTR = f"SELECT * FROM ({ALL_GROUPS_USER_CTR}) WHERE {IN_A} OR {IN_B}"

GROUP_BALANCE = f"""
SELECT exp_group, count(DISTINCT user_id) AS users, 100 * users / sum(users) OVER () AS share_pct
FROM ({USER_CTR})
GROUP BY exp_group
"""

SEGMENT_BALANCE = f"""
WITH cells AS (
    SELECT attribute, coalesce(value, 'unknown') AS segment,
        count(*) FILTER ({IN_A}) AS a, count(*) FILTER ({IN_B}) AS b
    FROM (
        SELECT exp_group,
            unnest(['platform', 'city', 'channel']) AS attribute, unnest([platform, city, channel]) AS value
        FROM ({USER_CTR}) LEFT JOIN feed_users USING (user_id)
    )
    GROUP BY ALL
),
expected AS (
    SELECT *, all_a * (a + b) / (all_a + all_b) AS usual_a, all_b * (a + b) / (all_a + all_b) AS usual_b
    FROM cells JOIN (SELECT attribute, sum(a) AS all_a, sum(b) AS all_b FROM cells GROUP BY ALL) USING (attribute)
    WHERE all_a > 0 AND all_b > 0
),
tests AS (
    SELECT attribute, sum((a - usual_a) ** 2 / usual_a + (b - usual_b) ** 2 / usual_b) AS chi2, count(*) - 1 AS df,
        100 * max(abs(a / all_a - b / all_b)) AS max_gap_pct
    FROM expected GROUP BY attribute HAVING count(*) > 1
)
SELECT attribute, (SELECT count(*) FROM cells WHERE cells.attribute = report.attribute) AS categories,
    chi2, df, {chi_square_p_value_sql("chi2", "df")} AS p_value, max_gap_pct
FROM (SELECT unnest(['platform', 'city', 'channel']) AS attribute) report LEFT JOIN tests USING (attribute)
"""

USERS_IN_SEVERAL_GROUPS = """
SELECT user_id, count(DISTINCT exp_group) AS group_count,
    first(exp_group ORDER BY group_rows DESC, exp_group) AS main_group,
    count(*) - max(group_rows) AS stray_events,
    count(*) FILTER (switched) AS switches,
    min(time) FILTER (switched) AS first_switch_at
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, exp_group) AS group_rows,
        exp_group <> lag(exp_group) OVER (PARTITION BY user_id ORDER BY time, exp_group) AS switched
    FROM feed_actions
    WHERE user_id IS NOT NULL AND exp_group IS NOT NULL AND time IS NOT NULL
)
GROUP BY user_id
HAVING group_count > 1
"""

CTR_HISTOGRAM = f"""
WITH rates AS (
    SELECT *, min(ctr) OVER () AS low, max(ctr) OVER () - low AS width, count(*) OVER () AS n,
        quantile_cont(ctr, 0.75) OVER () - quantile_cont(ctr, 0.25) OVER () AS iqr
    FROM ({USER_CTR})
    WHERE views > 0
),
placed AS (
    SELECT *,
        CAST(if(width = 0, 1, ceil(greatest(log2(n) + 1, width * cbrt(n) / nullif(2 * iqr, 0)))) AS INT) AS k,
        if(width = 0, 0, least(floor(k * (ctr - low) / width), k - 1)) AS bin
    FROM rates
),
bins AS (SELECT *, CAST(unnest(range(k)) AS INT) AS bin FROM (SELECT DISTINCT exp_group, low, width, k FROM placed))
SELECT exp_group, bins.bin, low + width * bins.bin / k AS bin_low, low + width * (bins.bin + 1) / k AS bin_high,
    count(user_id) AS users
FROM bins LEFT JOIN placed USING (exp_group, low, width, k, bin)
GROUP BY ALL
"""

CTR_DISTRIBUTION_GAP = f"""
WITH rates AS (SELECT exp_group, ctr FROM ({ALL_GROUPS_USER_CTR}) WHERE views > 0),
sizes AS (SELECT exp_group, count(*) AS n FROM rates GROUP BY ALL),
pairs AS (
    SELECT a.exp_group AS group_a, b.exp_group AS group_b, a.n AS n_a, b.n AS n_b
    FROM sizes a JOIN sizes b ON a.exp_group < b.exp_group
),
gaps AS (
    SELECT pairs.*, ctr, abs(
        n_b * count(*) FILTER (exp_group = group_a) OVER upto - n_a * count(*) FILTER (exp_group = group_b) OVER upto
    ) AS gap
    FROM pairs JOIN rates ON exp_group IN (group_a, group_b)
    WINDOW upto AS (PARTITION BY group_a, group_b ORDER BY ctr)
)
SELECT group_a, group_b, n_a, n_b, max(gap) / (n_a * n_b) AS distance, first(ctr ORDER BY gap DESC, ctr) AS at_ctr,
    distance > 1.358 * sqrt(1 / n_a + 1 / n_b) AS differs
FROM gaps
GROUP BY group_a, group_b, n_a, n_b
"""

WELCH_CTR_TEST = f"""
SELECT n_a, n_b, mean_a, mean_b, var_a, var_b, t, df, p_value
FROM {welch_test_sql(f"SELECT {moments_sql('ctr', a=IN_A, b=IN_B)} FROM ({USER_CTR})")}
"""

RANK_CTR_TEST = f"""
WITH ranked AS (
    SELECT exp_group, rank() OVER (ORDER BY ctr) + (count(*) OVER (PARTITION BY ctr) - 1) / 2 AS place
    FROM ({USER_CTR})
    WHERE views > 0
)
SELECT *, {chi_square_p_value_sql("z ** 2", "1")} AS p_value
FROM (
    SELECT count(*) FILTER ({IN_A}) AS n_a, count(*) FILTER ({IN_B}) AS n_b,
        (avg(place) FILTER ({IN_A}) - (n_a + 1) / 2) / nullif(n_b, 0) AS superiority,
        (avg(place) FILTER ({IN_A}) - avg(place)) / nullif(sqrt(var_samp(place) * n_b / n_a / count(*)), 0) AS z
    FROM ranked
)
"""

WEEKLY_USER_CTR = f"""
SELECT {WEEK_START} AS week_start, exp_group, user_id, {LIKES_VIEWS_AND_CTR}
FROM {EVENTS}
WHERE user_id IS NOT NULL AND exp_group IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
HAVING views > 0
"""

_WEEKLY_PAIRS = f"""
SELECT *
FROM (SELECT week_start, exp_group AS group_a, {moments_sql("ctr", a="true")} FROM ({WEEKLY_USER_CTR}) GROUP BY ALL)
JOIN (SELECT week_start, exp_group AS group_b, {moments_sql("ctr", b="true")} FROM ({WEEKLY_USER_CTR}) GROUP BY ALL)
    USING (week_start)
WHERE group_a < group_b
"""

WEEKLY_GROUP_TESTS = f"""
SELECT week_start, group_a, group_b, n_a, n_b, mean_a, mean_b, t, df, p_value,
    if(p_value IS NULL, NULL, least(1, p_value * count(p_value) OVER (PARTITION BY week_start))) AS p_adjusted
FROM {welch_test_sql(_WEEKLY_PAIRS)}
"""
