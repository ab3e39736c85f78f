-- The closed trailing hours, with the true number of customers.
SELECT
    span_start AS window_start,
    span_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS sessions,
    ((200 * count(*) + 60) // 120) / 100 AS sessions_per_min,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, window_start - to_minutes(5 * unnest(range(12))) AS span_start FROM {{streamed_sessions}})
WHERE span_start + INTERVAL 1 HOUR <= watermark
GROUP BY span_start
