SELECT (row_number() OVER (ORDER BY sessions_in_window DESC, customer_id NULLS FIRST))::INTEGER AS seq, *
FROM {{sessions_per_user}}
QUALIFY seq <= 20
