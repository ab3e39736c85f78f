SELECT *, {{percent paid_active_customers active_customers}} AS paid_share_pct
FROM (
    SELECT (SELECT count(*) FROM {{paid_customers}}) AS paid_active_customers,
           (SELECT count(*) FROM {{active_customers}}) AS active_customers
)
