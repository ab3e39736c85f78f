SELECT window_start, tier, window_end, count(*) AS sessions
FROM (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'anonymous'
        WHEN EXISTS (
            SELECT 1 FROM {{paying_periods}} p
            WHERE p.customer_id = s.customer_id AND s.day BETWEEN first_day AND coalesce(last_day, s.day)
        ) THEN 'paid'
        ELSE 'free' END AS tier
    FROM {{streamed_sessions}} s
)
WHERE window_end <= watermark
GROUP BY ALL
