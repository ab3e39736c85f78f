SELECT customer_id, sessions_in_window, label, prediction, probability_like,
       row_number() OVER (ORDER BY sessions_in_window DESC, customer_id NULLS FIRST) AS seq
FROM {{engagement_classifier}}
WHERE split = 'test'
