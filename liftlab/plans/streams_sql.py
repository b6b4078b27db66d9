"""DuckDB reference queries for the final tables of :mod:`liftlab.plans.streams`, using the jobs' default arguments."""

from liftlab.plans.defaults import CAMPAIGN_STUDY
from liftlab.plans.loads_sql import PARSED_LINES
from liftlab.plans.shared_sql import (
    EVENTS,
    LIKES_VIEWS_AND_CTR,
    SERIES_VALUES,
    in_period_sql,
    moments_sql,
    welch_test_sql,
)
from liftlab.plans.splits_sql import IN_A, IN_B

RUNNING_USER_CTR = f"""
SELECT exp_group, user_id, {LIKES_VIEWS_AND_CTR}, max(time) AS last_time
FROM feed_actions
WHERE exp_group IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
"""

REGISTERED_POSTS = """
SELECT post_id, first_time, CAST(first_time AS DATE) AS first_day, first_loaded_at,
    NOT bool_or(loaded_at = first_loaded_at AND time = first_time) AS corrected
FROM (
    SELECT *, min(time) OVER post AS first_time, min(loaded_at) OVER post AS first_loaded_at
    FROM feed_actions
    WHERE post_id IS NOT NULL AND time IS NOT NULL
    WINDOW post AS (PARTITION BY post_id)
)
GROUP BY ALL
"""

_DAILY_GROUP_STATS = f"""
SELECT day, count(*) FILTER ({IN_A}) AS users_a, count(*) FILTER ({IN_B}) AS users_b, {moments_sql("ctr", a=IN_A, b=IN_B)}
FROM (
    SELECT day, exp_group, user_id, {LIKES_VIEWS_AND_CTR}
    FROM {EVENTS}
    WHERE user_id IS NOT NULL AND day IS NOT NULL AND ({IN_A} OR {IN_B})
    GROUP BY ALL
)
GROUP BY day
"""

DAILY_SPLIT_CHECKS = f"""
SELECT day, users_a, users_b, 100 * users_a / (users_a + users_b) AS share_a_pct, mean_a, mean_b, t, df, p_value
FROM {welch_test_sql(_DAILY_GROUP_STATS)}
"""

HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', time) AS hour_start, count(DISTINCT user_id) AS users, {LIKES_VIEWS_AND_CTR}
FROM feed_actions
WHERE loaded_at <= date_trunc('hour', time) + INTERVAL 25 HOUR
GROUP BY ALL
"""

DELIVERED_FILES = f"""
SELECT file_name, first_received_at,
    count(*) FILTER (received_at = first_received_at AND status = 'ok') AS loaded,
    count(*) FILTER (received_at = first_received_at AND status <> 'ok') AS quarantined,
    count(*) FILTER (received_at > first_received_at) AS skipped
FROM (SELECT *, min(received_at) OVER (PARTITION BY file_name) AS first_received_at FROM action_lines)
JOIN ({PARSED_LINES}) USING (line_id)
GROUP BY file_name, first_received_at
"""

OPEN_ALERTS = f"""
WITH series AS ({SERIES_VALUES}),
ranges AS (
    SELECT app_id, metric, avg(value) AS pre_mean, stddev_samp(value) AS pre_sd
    FROM series
    WHERE {in_period_sql(CAMPAIGN_STUDY.pre)}
    GROUP BY ALL
    HAVING count(*) >= 3 AND min(value) < max(value)
)
SELECT app_id, metric, day, value, pre_mean, pre_sd, (value - pre_mean) / pre_sd AS z
FROM series JOIN ranges USING (app_id, metric)
WHERE day > DATE '{CAMPAIGN_STUDY.pre.last}' AND abs(z) > 3
"""
