-- Each customer's earliest signup date.
SELECT customer_id, min(signup_date) AS signup_date
FROM customers
WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
GROUP BY customer_id
