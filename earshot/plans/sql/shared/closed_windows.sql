-- The windows that one run of the traffic stream stores, with the true number of customers.
SELECT window_start, window_end, count(*) AS sessions, count(DISTINCT customer_id) AS customers
FROM {{streamed_sessions}}
WHERE window_end <= watermark
GROUP BY ALL
