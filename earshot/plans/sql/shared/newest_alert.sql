-- The verdict on the newest closed window, with the true number of customers.
WITH recent AS (SELECT * FROM {{closed_windows}} ORDER BY window_start DESC LIMIT 12)
SELECT
    *,
    (SELECT avg(sessions) FROM recent) AS recent_avg,
    (SELECT quantile_cont(sessions, 0.95) FROM recent) AS recent_p95,
    sessions > (SELECT quantile_cont(sessions, 0.95) FROM recent) + 1e-6 AS spike_flag
FROM recent
ORDER BY window_start DESC
LIMIT 1
