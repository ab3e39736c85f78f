WITH s AS (
    SELECT * FROM {{timed_sessions}} WHERE window_start IN (SELECT window_start FROM {{spike_history}} WHERE spike_flag)
), busiest AS (
    SELECT window_start, customer_id AS top_customer_id, count(*) AS n
    FROM s
    WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY n DESC, top_customer_id) = 1
), totals AS (
    SELECT
        window_start, count(*) AS sessions, count(DISTINCT customer_id) AS customers,
        count(*) - count(customer_id) AS anonymous_rows,
        count(session_id) - count(DISTINCT [customer_id, session_id]) FILTER (session_id IS NOT NULL) AS repeated_rows
    FROM s
    GROUP BY window_start
)
SELECT *, {{percent top_customer_rows sessions}} AS top_customer_pct
FROM (
    SELECT totals.*, top_customer_id, coalesce(n, 0) AS top_customer_rows
    FROM totals LEFT JOIN busiest USING (window_start)
)
