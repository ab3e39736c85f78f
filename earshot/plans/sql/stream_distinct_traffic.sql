SELECT window_start, window_end, count(DISTINCT [customer_id, session_id]) AS sessions,
       count(DISTINCT customer_id) AS customers
FROM {{streamed_sessions}}
WHERE window_end <= watermark
GROUP BY ALL
