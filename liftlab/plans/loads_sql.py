"""DuckDB reference queries for the exact results of :mod:`liftlab.plans.loads` with default arguments."""

from liftlab.plans.defaults import FIRST_STORED_AT, SPLIT_WEEK, TESTED_GROUPS
from liftlab.plans.metrics_sql import DAILY_METRICS, ALL_DAILY_METRICS
from liftlab.plans.shared_sql import EVENTS, LIKES_AND_VIEWS, in_period_sql
from liftlab.sources.schemas import LOAD_TIME_COLUMNS, TABLE_COLUMNS

EVENT_LOG_EXTRACT = f"""
SELECT user_id, post_id, action, time, exp_group, day,
    coalesce(action = 'like', false) AS is_like, coalesce(action = 'view', false) AS is_view
FROM {EVENTS}
WHERE exp_group IN {TESTED_GROUPS} AND {in_period_sql(SPLIT_WEEK)}
"""


def _is_integer_or_null_sql(field: str, sql_type: str) -> str:
    return rf"({field} = '\N' OR regexp_full_match({field}, '-?[0-9]+') AND TRY_CAST({field} AS {sql_type}) IS NOT NULL)"


PARSED_LINES = rf"""
WITH checked AS (
    SELECT line_id, f, CASE
        WHEN len(f) IS DISTINCT FROM 5 THEN 'bad_shape'
        WHEN NOT ({_is_integer_or_null_sql("f[1]", "BIGINT")} AND {_is_integer_or_null_sql("f[2]", "BIGINT")} AND {_is_integer_or_null_sql("f[5]", "INT")})
            THEN 'bad_number'
        WHEN len(f[4]) <> 19 OR CAST(TRY_CAST(f[4] AS TIMESTAMP) AS VARCHAR) IS DISTINCT FROM f[4] THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM action_lines)
)
SELECT line_id, status, CAST(v[1] AS BIGINT) AS user_id, CAST(v[2] AS BIGINT) AS post_id, v[3] AS action,
    CAST(v[4] AS TIMESTAMP) AS time, CAST(v[5] AS INT) AS exp_group
FROM (SELECT *, if(status = 'ok', [nullif(field, '\N') FOR field IN f], NULL) AS v FROM checked)
"""

MERGED_LOG_DAYS = f"""
WITH logged AS (SELECT user_id, post_id, action, time, exp_group FROM feed_actions),
offered AS (SELECT user_id, post_id, action, time, exp_group FROM ({PARSED_LINES}) WHERE status = 'ok')
SELECT CAST(time AS DATE) AS day, count(*) FILTER (kind = 'old') AS rows_before,
    count(*) FILTER (kind = 'line') AS valid_lines, count(*) FILTER (kind = 'new') AS rows_added,
    rows_before + rows_added AS rows_after
FROM (
    SELECT time, 'old' AS kind FROM logged
    UNION ALL SELECT time, 'line' FROM offered
    UNION ALL SELECT time, 'new' FROM (FROM offered EXCEPT FROM logged)
)
WHERE time IS NOT NULL
GROUP BY day
"""

DAILY_HISTORY = f"""
SELECT *, CAST(sum(new_posts) OVER (ORDER BY day) AS BIGINT) AS total_posts FROM ({ALL_DAILY_METRICS})
"""

RESTATED_DAILY_METRICS = f"""
WITH early_loads AS (SELECT * FROM feed_actions WHERE loaded_at < TIMESTAMP '{FIRST_STORED_AT}'),
earlier AS (WITH feed_actions AS (FROM early_loads) {DAILY_METRICS}),
later AS ({DAILY_METRICS})
SELECT later.*, CASE
    WHEN earlier.day IS NULL THEN 'inserted'
    WHEN earlier IS DISTINCT FROM later THEN 'updated'
    ELSE 'unchanged' END AS change
FROM later LEFT JOIN earlier ON earlier.day = later.day
"""

USER_DAYS = f"""
SELECT day, exp_group, user_id, count(*) AS events, {LIKES_AND_VIEWS}, max(loaded_at) AS last_loaded_at
FROM {EVENTS}
WHERE day IS NOT NULL AND exp_group IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
"""

USER_HISTORY = f"""
SELECT exp_group, user_id, count(*) AS events, count(DISTINCT day) AS active_days,
    min(time) AS first_time, max(time) AS last_time,
    count(*) FILTER (action = 'like' AND {in_period_sql(SPLIT_WEEK)}) AS likes,
    count(*) FILTER (action = 'view' AND {in_period_sql(SPLIT_WEEK)}) AS views,
    likes / nullif(views, 0) AS ctr
FROM {EVENTS}
GROUP BY exp_group, user_id
"""

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in TABLE_COLUMNS
)

LOADS_BY_DAY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, CAST({load_time_col} AS DATE) AS day,
        count(DISTINCT {load_time_col}) AS loads, count(*) AS row_count, max({load_time_col}) AS last_load
    FROM {name}
    GROUP BY CAST({load_time_col} AS DATE)"""
    for name, load_time_col in LOAD_TIME_COLUMNS.items()
)
