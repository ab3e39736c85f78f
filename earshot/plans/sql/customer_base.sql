SELECT DISTINCT customer_id FROM customers
