WITH listening AS (
    SELECT customer_id, count(DISTINCT session_id) AS n, count(DISTINCT day) AS n_days,
           min(ts) AS first_start, max(ts) AS last_start
    FROM {{window_sessions}}
    GROUP BY customer_id
)
SELECT
    customer_id, c.customer_id IS NOT NULL AS registered, n IS NOT NULL AS active,
    coalesce(n >= 80, false) AS engaged, p.customer_id IS NOT NULL AS paid,
    coalesce(n, 0) AS sessions_in_window, coalesce(n_days, 0) AS active_days, first_start, last_start
FROM {{customer_base}} c
FULL JOIN listening USING (customer_id)
FULL JOIN {{paid_customers}} p USING (customer_id)
WHERE customer_id IS NOT NULL
