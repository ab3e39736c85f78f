SELECT *, {{percent paid_active_customers active_customers}} AS paid_share_pct
FROM (
    SELECT count(p.customer_id) AS paid_active_customers, count(*) AS active_customers
    FROM {{active_customers}} a LEFT JOIN {{paid_customers}} p ON p.customer_id = a.customer_id
)
