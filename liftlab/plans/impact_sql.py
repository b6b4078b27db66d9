"""DuckDB reference queries for the SQL-expressible results of :mod:`liftlab.plans.impact` with default arguments."""

from liftlab.plans.shared_sql import SERIES_VALUES

# Two-filter smoother: the smoothed level is the precision-weighted mean of a forward and a backward Kalman filter.
SERIES_LEVEL_FILTER = f"""
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER along AS n, abs(day - lag(day) OVER along) / 4 AS drift
    FROM (SELECT *, unnest([1, -1]) AS direction FROM ({SERIES_VALUES}))
    WINDOW along AS (PARTITION BY app_id, metric, direction ORDER BY direction * epoch(day))
),
states AS (
    SELECT app_id, metric, direction, n, day, value,
        CAST(NULL AS DOUBLE) AS forecast, CAST(0 AS DOUBLE) AS trust, value AS filtered
    FROM steps WHERE n = 1
    UNION ALL
    SELECT app_id, metric, direction, b.n, b.day, b.value, a.filtered, 1 / (1 / (a.trust + 1) + drift) AS carried,
        (carried * a.filtered + b.value) / (carried + 1)
    FROM states a JOIN steps b USING (app_id, metric, direction)
    WHERE b.n = a.n + 1
)
SELECT app_id, metric, day, a.value, a.forecast, a.filtered,
    ((a.trust + 1) * a.filtered + b.trust * coalesce(b.forecast, 0)) / (a.trust + 1 + b.trust) AS smoothed
FROM states a JOIN states b USING (app_id, metric, day)
WHERE a.direction = 1 AND b.direction = -1
"""
