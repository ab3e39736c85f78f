SELECT *, {{percent engaged_users users}} AS engaged_users_pct
FROM (
    SELECT
        coalesce(nullif(lower(trim(device_type, ' ')), ''), 'unknown') AS device,
        count(DISTINCT [s.customer_id, session_id]) FILTER (session_id IS NOT NULL) AS sessions,
        count(DISTINCT [s.customer_id]) AS users,
        count(DISTINCT [s.customer_id]) FILTER (sessions_in_window IS NOT NULL) AS engaged_users
    FROM {{window_sessions}} s LEFT JOIN {{engaged_users}} e ON e.customer_id IS NOT DISTINCT FROM s.customer_id
    GROUP BY device
)
