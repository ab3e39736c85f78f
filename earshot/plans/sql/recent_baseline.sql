SELECT avg(sessions) AS recent_avg, quantile_cont(sessions, 0.95) AS recent_p95 FROM {{latest_windows}}
