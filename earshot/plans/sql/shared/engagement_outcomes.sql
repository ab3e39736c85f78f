-- Whom the engagement model scores, with the single figure that it has to keep up with.
SELECT customer_id, split, label, sessions AS rival FROM {{june_customers}}
