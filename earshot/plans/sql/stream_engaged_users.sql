SELECT customer_id, count(session_id) AS sessions_in_window, count(session_id) >= 80 AS engaged,
       (list(began ORDER BY began) FILTER (session_id IS NOT NULL))[80] AS engaged_at
FROM (SELECT customer_id, session_id, min(ts) AS began FROM {{window_sessions}} GROUP BY ALL)
GROUP BY customer_id
