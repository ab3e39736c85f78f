SELECT customer_id, count(DISTINCT session_id) AS sessions_in_window
FROM {{window_sessions}}
GROUP BY customer_id
