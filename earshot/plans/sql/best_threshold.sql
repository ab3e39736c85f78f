SELECT coalesce(first(threshold ORDER BY f1 DESC, threshold), 80) AS threshold, coalesce(max(f1), 0) AS f1
FROM {{threshold_sweep}}
