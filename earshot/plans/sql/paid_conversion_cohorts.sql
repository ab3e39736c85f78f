WITH waits AS (
    SELECT signup_date, (
        SELECT min(first_day) FROM {{flagged_subscriptions}} p
        WHERE p.customer_id = c.customer_id AND has_period AND is_paid AND first_day >= signup_date
    ) - signup_date AS wait
    FROM {{signups}} c
), counts AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS customers,
           count(wait) AS converted, count(*) FILTER (wait <= 30) AS converted_30d, median(wait) AS median_days
    FROM waits
    GROUP BY ALL
)
SELECT * EXCLUDE (median_days), {{percent converted customers}} AS conversion_pct, median_days FROM counts
