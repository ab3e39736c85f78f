WITH delivered AS {{delivered_sessions}}, stored AS {{restarted_windows}}, deliveries AS (
    SELECT d::INTEGER AS delivery, (SELECT max(ts) FROM delivered WHERE delivered.delivery <= d) - INTERVAL 1 HOUR AS reached
    FROM range(1, 4) numbers(d)
), visible AS (
    SELECT delivery, window_start, sessions, row_number() OVER (PARTITION BY delivery ORDER BY window_start DESC) AS age
    FROM deliveries LEFT JOIN stored ON window_end <= reached
)
SELECT *, sessions > recent_p95 + 1e-6 AS spike_flag
FROM (
    SELECT
        delivery, count(sessions) AS n_windows, coalesce(sum(sessions), 0)::BIGINT AS total_sessions,
        max(window_start) AS window_start, max(sessions) FILTER (age = 1) AS sessions,
        avg(sessions) FILTER (age <= 12) AS recent_avg, quantile_cont(sessions, 0.95) FILTER (age <= 12) AS recent_p95
    FROM visible
    GROUP BY delivery
)
