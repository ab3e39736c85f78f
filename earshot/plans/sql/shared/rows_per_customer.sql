-- The true figures behind the heavy-user estimates.
SELECT customer_id, count(*) AS n_rows FROM sessions WHERE customer_id IS NOT NULL GROUP BY customer_id
