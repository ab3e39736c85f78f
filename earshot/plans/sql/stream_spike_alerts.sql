SELECT window_start, window_end, sessions, avg(sessions) OVER recent AS recent_avg,
       quantile_cont(sessions, 0.95) OVER recent AS recent_p95
FROM {{restarted_windows}}
WINDOW recent AS (ORDER BY window_start ROWS 11 PRECEDING)
QUALIFY sessions > max(sessions) OVER (ORDER BY window_start ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)
