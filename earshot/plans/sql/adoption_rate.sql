SELECT *, {{percent customers_with_sessions all_customers}} AS session_adoption_rate_pct
FROM (
    SELECT (SELECT count(*) FROM {{active_customers}}) AS customers_with_sessions,
           (SELECT count(*) FROM {{customer_base}}) AS all_customers
)
