SELECT
    *, avg(sessions) OVER recent AS recent_avg, quantile_cont(sessions, 0.95) OVER recent AS recent_p95,
    coalesce(sessions > max(sessions) OVER earlier, false) AS spike_flag
FROM {{traffic_windows}}
WINDOW recent AS (ORDER BY window_start ROWS 11 PRECEDING),
       earlier AS (ORDER BY window_start ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)
