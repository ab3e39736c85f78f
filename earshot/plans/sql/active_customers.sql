SELECT DISTINCT customer_id FROM {{window_sessions}}
