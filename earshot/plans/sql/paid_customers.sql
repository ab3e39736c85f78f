SELECT DISTINCT customer_id FROM {{paying_periods}} WHERE in_window
