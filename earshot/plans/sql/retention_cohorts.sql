WITH members AS (
    SELECT customer_id, cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT *, date_trunc('week', signup_date)::DATE AS cohort_week FROM {{signups}})
), counts AS (
    SELECT cohort_week, ((day - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
           count(DISTINCT customer_id) AS active_customers
    FROM {{timed_sessions}} JOIN members USING (customer_id)
    WHERE day >= cohort_week
    GROUP BY ALL
)
SELECT *, {{percent active_customers cohort_size}} AS retention_pct FROM counts
