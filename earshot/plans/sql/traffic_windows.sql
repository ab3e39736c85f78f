SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS sessions, count(DISTINCT customer_id) AS customers
FROM {{timed_sessions}}
GROUP BY window_start
