-- The true number of active customers per day, week, month and analysis window.
WITH s AS (SELECT * FROM {{timed_sessions}} WHERE customer_id IS NOT NULL)
SELECT grain, period_start::DATE AS period_start, count(*) AS session_rows,
       count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT 'day' AS grain, day AS period_start, customer_id FROM s
    UNION ALL SELECT 'week', date_trunc('week', day), customer_id FROM s
    UNION ALL SELECT 'month', date_trunc('month', day), customer_id FROM s
    UNION ALL SELECT 'window', DATE '2025-07-01', customer_id FROM s
        WHERE day BETWEEN DATE '2025-07-01' AND DATE '2025-08-31'
)
GROUP BY ALL
