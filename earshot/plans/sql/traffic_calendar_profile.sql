WITH grid AS (
    SELECT window_start, coalesce(sessions, 0) AS n
    FROM range(TIMESTAMP '2025-07-01', TIMESTAMP '2025-09-01', INTERVAL 5 MINUTE) marks(window_start)
    LEFT JOIN {{traffic_windows}} USING (window_start)
)
SELECT
    CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END AS day_kind,
    hour(window_start)::INTEGER AS hour_of_day, count(*) AS n_windows, count(*) FILTER (n = 0) AS empty_windows,
    avg(n) AS avg_sessions, quantile_cont(n, 0.95) AS p95_sessions, max(n) AS max_sessions
FROM grid JOIN dates ON calendar_date = window_start::DATE
GROUP BY ALL
