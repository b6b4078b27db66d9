"""DuckDB reference queries for the jobs in :mod:`liftlab.plans.metrics`, using their default arguments."""

from liftlab.plans.defaults import (
    CAMPAIGN_WINDOW,
    CAMPAIGN_START,
    CAMPAIGN_WEEK,
    DROP_DAY,
    REPORT_PERIOD,
    PRE_CAMPAIGN_WEEK,
)
from liftlab.plans.shared_sql import (
    DAILY_ACTIVITY_AGGS,
    EVENTS,
    LIKES_AND_VIEWS,
    LIKES_VIEWS_AND_CTR,
    SERIES_VALUES,
    WEEK_START,
    correlation_sql,
    in_period_sql,
)

POST_FIRST_SEEN = """
SELECT post_id, min(time) AS first_time, CAST(min(time) AS DATE) AS first_day
FROM feed_actions
WHERE post_id IS NOT NULL AND time IS NOT NULL
GROUP BY post_id
"""

ALL_DAILY_METRICS = f"""
SELECT *, (SELECT count(*) FROM ({POST_FIRST_SEEN}) WHERE first_day = day) AS new_posts
FROM (SELECT day, {DAILY_ACTIVITY_AGGS} FROM {EVENTS} WHERE day IS NOT NULL GROUP BY day)
"""

DAILY_METRICS = f"SELECT * FROM ({ALL_DAILY_METRICS}) WHERE {in_period_sql(REPORT_PERIOD)} AND new_posts > 0"

FIRST_DAYS = f"""
SELECT CAST(row_number() OVER (ORDER BY day) AS INT) AS position, * FROM ({DAILY_METRICS}) ORDER BY day LIMIT 10
"""

DAILY_METRICS_BY_GROUP = f"""
WITH rates AS (SELECT exp_group, day, user_id, {LIKES_VIEWS_AND_CTR} FROM {EVENTS} GROUP BY ALL)
SELECT *
FROM (SELECT exp_group, day, {DAILY_ACTIVITY_AGGS} FROM {EVENTS} GROUP BY ALL)
JOIN (SELECT exp_group, day, avg(ctr) FILTER (user_id IS NOT NULL) AS mean_user_ctr FROM rates GROUP BY ALL)
    USING (exp_group, day)
"""

DAILY_METRICS_BY_SEGMENT = f"""
SELECT attribute, coalesce(value, 'unknown') AS segment, day, {DAILY_ACTIVITY_AGGS}
FROM (
    SELECT *,
        unnest(['platform', 'city', 'channel', 'all']) AS attribute, unnest([platform, city, channel, 'all']) AS value
    FROM {EVENTS} LEFT JOIN feed_users USING (user_id)
    WHERE {in_period_sql(REPORT_PERIOD)}
)
GROUP BY ALL
"""

PERIOD_METRICS = f"""
WITH periods AS (SELECT period, first_day AS since, coalesce(last_day, DATE 'infinity') AS until FROM study_periods)
SELECT period, count(DISTINCT day) AS active_days, count(DISTINCT user_id) AS users, {LIKES_VIEWS_AND_CTR},
    (SELECT count(*) FROM ({POST_FIRST_SEEN}) WHERE first_day BETWEEN since AND until) AS new_posts
FROM periods LEFT JOIN {EVENTS} ON day BETWEEN since AND until
GROUP BY period, since, until
"""

_METRIC_NAMES = (
    "unnest(['dau', 'likes', 'views', 'ctr', 'avg_likes', 'avg_views', 'new_posts'])"
)
_METRIC_SERIES = f"""
SELECT {_METRIC_NAMES} AS metric, day, unnest([dau, likes, views, ctr, avg_likes, avg_views, new_posts]) AS value
FROM ({DAILY_METRICS})
UNION ALL
SELECT {_METRIC_NAMES}, NULL, NULL
"""

PRE_POST_SERIES = f"""
WITH series AS ({_METRIC_SERIES})
SELECT metric, 'pre' AS period, day, value FROM series WHERE {in_period_sql(PRE_CAMPAIGN_WEEK)}
UNION ALL
SELECT metric, 'post', day, value FROM series WHERE {in_period_sql(CAMPAIGN_WEEK)}
"""

PRE_POST_CHANGE = f"""
SELECT *, CAST(row_number() OVER (ORDER BY abs(change_pct) DESC NULLS LAST, metric) AS INT) AS position
FROM (
    SELECT metric,
        avg(value) FILTER ({in_period_sql(PRE_CAMPAIGN_WEEK)}) AS pre_mean,
        avg(value) FILTER ({in_period_sql(CAMPAIGN_WEEK)}) AS post_mean,
        100 * (post_mean / nullif(pre_mean, 0) - 1) AS change_pct
    FROM ({_METRIC_SERIES})
    GROUP BY metric
)
"""

METRIC_CORRELATIONS = f"""
WITH series AS ({_METRIC_SERIES})
SELECT a.metric AS metric_a, b.metric AS metric_b, {correlation_sql("a.value", "b.value")}
FROM series a JOIN series b ON a.day IS NOT DISTINCT FROM b.day
GROUP BY ALL
"""

APP_METRIC_CORRELATIONS = f"""
WITH series AS ({SERIES_VALUES})
SELECT app_id, a.metric AS metric_a, b.metric AS metric_b, {correlation_sql("a.value", "b.value")}
FROM series a JOIN series b USING (app_id, day)
WHERE a.metric < b.metric
GROUP BY ALL
"""

CAMPAIGN_TOP_POSTS = f"""
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, post_id) AS INT) AS position,
    post_id, likes, views, ctr,
    100 * views / sum(views) OVER (PARTITION BY day) AS view_share_pct,
    CAST(day - first_day AS INT) AS age_days
FROM (SELECT day, post_id, {LIKES_VIEWS_AND_CTR} FROM {EVENTS} WHERE {in_period_sql(CAMPAIGN_WINDOW)} GROUP BY ALL)
JOIN ({POST_FIRST_SEEN}) USING (post_id)
WHERE views > 0
QUALIFY position <= 10
"""

NEW_AND_RETURNING_USERS = f"""
WITH active AS (SELECT DISTINCT user_id, day FROM {EVENTS} WHERE user_id IS NOT NULL AND day IS NOT NULL),
gaps AS (
    SELECT day, day - (SELECT max(b.day) FROM active b WHERE b.user_id = a.user_id AND b.day < a.day) AS gap
    FROM active a
)
SELECT day, count(*) AS dau,
    count(*) FILTER (gap IS NULL) AS new_users,
    count(*) FILTER (gap <= 7) AS retained_users,
    count(*) FILTER (gap > 7) AS revived_users,
    (SELECT count(DISTINCT user_id) FROM active WHERE active.day <= gaps.day) AS total_users
FROM gaps
GROUP BY day
"""

COHORT_RETENTION = f"""
WITH weeks AS (SELECT user_id, {WEEK_START} AS week FROM {EVENTS} WHERE user_id IS NOT NULL AND day IS NOT NULL),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, 100 * active_users / cohort_users AS retention_pct
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_users
"""

DAU_DROP_BREAKDOWN = f"""
SELECT coalesce(platform, 'unknown') AS platform, coalesce(city, 'unknown') AS city,
    count(DISTINCT user_id) FILTER (day = DATE '{DROP_DAY}') AS dau,
    count(DISTINCT (user_id, day)) FILTER (day < DATE '{DROP_DAY}') / 7 AS baseline_dau,
    baseline_dau - dau AS lost_users,
    100 * lost_users / nullif(baseline_dau, 0) AS lost_pct
FROM {EVENTS} LEFT JOIN feed_users USING (user_id)
WHERE user_id IS NOT NULL AND DATE '{DROP_DAY}' - day BETWEEN 0 AND 7
GROUP BY 1, 2
"""

USER_CAMPAIGN_RESPONSE = f"""
WITH recent AS (SELECT *, DATE '{CAMPAIGN_START}' - day BETWEEN 1 AND 7 AS in_base FROM {EVENTS}),
report AS (
    SELECT metric, DATE '{CAMPAIGN_START}' + unnest([0, 7, 14]) AS week_start
    FROM (SELECT unnest(['likes', 'views']) AS metric)
),
counts AS (
    SELECT metric, week_start, user_id,
        count(*) FILTER (action || 's' = metric AND in_base) AS base,
        count(*) FILTER (action || 's' = metric AND day - week_start BETWEEN 0 AND 6) AS later
    FROM (SELECT *, unnest((SELECT list(report) FROM report), recursive := true) FROM recent)
    WHERE user_id IN (SELECT user_id FROM recent WHERE in_base)
    GROUP BY ALL
)
SELECT metric, week_start, count(user_id) AS users, avg(base) AS mean_base, avg(later) AS mean_week,
    count(*) FILTER (later > base) AS users_up, count(*) FILTER (later < base) AS users_down,
    median(later - base) AS median_change
FROM report LEFT JOIN counts USING (metric, week_start)
GROUP BY ALL
"""

EVENT_LOG_AUDIT = f"""
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS events,
    count(*) - count(user_id) AS no_user, count(*) - count(post_id) AS no_post,
    count(*) - count(action) AS no_action, count(*) - count(time) AS no_time,
    count(*) - count(exp_group) AS no_group,
    count(*) FILTER (action NOT IN ('like', 'view')) AS other_actions,
    count(*) FILTER (day < CAST(loaded_at AS DATE)) AS late_rows,
    count(*) FILTER (copy_number > 1) AS repeats
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY user_id, post_id, action, time, exp_group ORDER BY loaded_at) AS copy_number
    FROM {EVENTS}
)
GROUP BY load_day
"""

ACTIONS_BY_GROUP = f"""
SELECT exp_group, action, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts
FROM {EVENTS}
WHERE {in_period_sql(REPORT_PERIOD)}
GROUP BY ALL
"""

SESSIONS = f"""
SELECT user_id, min(day) AS day, min(time) AS first_time, max(time) AS last_time,
    (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS seconds, {LIKES_AND_VIEWS}
FROM (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY time) AS session
    FROM (
        SELECT *, epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY user_id ORDER BY time)) AS pause
        FROM {EVENTS} WHERE user_id IS NOT NULL AND time IS NOT NULL
    )
)
GROUP BY user_id, session
"""

DAILY_SESSIONS = f"""
SELECT day, count(*) AS sessions, count(DISTINCT user_id) AS users,
    CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
    count(*) FILTER (likes > 0) AS liked_sessions, avg(views) AS views_per_session,
    avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM ({SESSIONS})
GROUP BY day
"""

_DISTINCT_EVENTS = f"""(
    SELECT DISTINCT user_id, post_id, action, time, day FROM {EVENTS}
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL AND action IN ('like', 'view')
)"""

ATTRIBUTED_LIKES = f"""
SELECT l.user_id, l.post_id, l.time, v.time AS view_time, v.time IS NULL AS orphan
FROM (FROM {_DISTINCT_EVENTS} WHERE action = 'like') l
ASOF LEFT JOIN (FROM {_DISTINCT_EVENTS} WHERE action = 'view') v
    ON l.user_id = v.user_id AND l.post_id = v.post_id AND l.time >= v.time
"""

DAILY_CONVERSION = f"""
WITH matches AS ({ATTRIBUTED_LIKES}),
outcomes AS (
    SELECT user_id, post_id, 'view' AS action, view_time AS time,
        min(epoch_us(matches.time) - epoch_us(view_time)) / 1e6 AS delay
    FROM matches GROUP BY user_id, post_id, view_time
    UNION ALL BY NAME SELECT user_id, post_id, 'like' AS action, time, orphan FROM matches
)
SELECT day, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
    count(*) FILTER (orphan) AS orphan_likes, count(delay) AS liked_views,
    liked_views / nullif(views, 0) AS conversion, median(delay) AS median_delay
FROM {_DISTINCT_EVENTS} LEFT JOIN outcomes USING (user_id, post_id, action, time)
GROUP BY day
"""
