WITH grid AS (
    SELECT window_start, coalesce(sessions, 0) AS sessions
    FROM range(TIMESTAMP '2025-06-20', TIMESTAMP '2025-09-01', INTERVAL 5 MINUTE) marks(window_start)
    LEFT JOIN {{traffic_windows}} USING (window_start)
)
SELECT
    *, avg(sessions) OVER recent AS baseline_avg,
    quantile_cont(sessions, 0.05) OVER recent AS baseline_p05,
    quantile_cont(sessions, 0.95) OVER recent AS baseline_p95,
    CASE WHEN sessions > max(sessions) OVER earlier THEN 'spike'
         WHEN sessions < min(sessions) OVER earlier THEN 'drop' ELSE 'normal' END AS verdict
FROM grid
WINDOW recent AS (PARTITION BY window_start::TIME ORDER BY window_start ROWS 11 PRECEDING),
       earlier AS (PARTITION BY window_start::TIME ORDER BY window_start ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)
QUALIFY window_start >= TIMESTAMP '2025-07-01'
