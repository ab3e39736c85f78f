SELECT
    customer_id, session_id,
    min(ts) AS session_start_ts,
    max(duration_seconds) FILTER (duration_seconds >= 0) AS duration_seconds,
    make_timestamp(epoch_us(min(arrived_at))) AS first_arrived_at,
    count(*) AS n_copies
FROM {{timed_sessions}}
WHERE session_id IS NOT NULL
GROUP BY customer_id, session_id
