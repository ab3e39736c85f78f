-- The windows stored after the three monthly deliveries, with the true number of customers.
SELECT window_start, window_end, count(*) AS sessions, count(DISTINCT customer_id) AS customers
FROM {{delivered_sessions}}
WHERE NOT is_late AND window_end <= watermark
GROUP BY ALL
