SELECT
    customer_id, min(sub_start_ts) AS paid_since,
    max(ts) FILTER (day < DATE '2025-07-01') AS last_session_ts,
    min(ts) FILTER (day > DATE '2025-08-31') AS next_session_ts
FROM {{paying_periods}} LEFT JOIN {{timed_sessions}} USING (customer_id)
WHERE in_window AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) FILTER (day BETWEEN DATE '2025-07-01' AND DATE '2025-08-31') = 0
