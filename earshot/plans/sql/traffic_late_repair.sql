SELECT *, CASE late_sessions WHEN 0 THEN 'kept' WHEN sessions THEN 'inserted' ELSE 'updated' END AS action
FROM (
    SELECT
        window_start, window_start + INTERVAL 5 MINUTE AS window_end,
        count(*) AS sessions, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (epoch_us(arrived_at) > epoch_us(window_start + INTERVAL 65 MINUTE)) AS late_sessions
    FROM {{timed_sessions}}
    GROUP BY window_start
)
