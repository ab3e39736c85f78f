-- Whom the conversion model scores, with the single figure that it has to keep up with.
WITH first_payments AS (
    SELECT customer_id, min(first_day) AS paid_on
    FROM {{flagged_subscriptions}}
    WHERE has_period AND is_paid
    GROUP BY customer_id
)
SELECT customer_id, split, coalesce(paid_on <= DATE '2025-08-31', false)::INTEGER AS label, sessions AS rival
FROM {{june_customers}} LEFT JOIN first_payments USING (customer_id)
WHERE paid_on IS NULL OR paid_on >= DATE '2025-07-01'
