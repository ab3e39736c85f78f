-- The forecast's hours with their real counts and those of the last week before them.
WITH hourly AS (SELECT date_trunc('hour', ts) AS mark, count(*) AS n FROM {{timed_sessions}} GROUP BY 1)
SELECT
    TIMESTAMP '2025-09-01' + to_hours(h) AS hour_start,
    coalesce((SELECT n FROM hourly WHERE mark = hour_start), 0) AS actual_sessions,
    coalesce((SELECT n FROM hourly WHERE mark = TIMESTAMP '2025-08-25' + to_hours(h % 168)), 0) AS naive_sessions
FROM range(336) hours(h)
