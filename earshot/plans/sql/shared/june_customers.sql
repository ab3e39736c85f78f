-- The customers who listened in June, with their June figures, later engagement and split.
SELECT
    customer_id,
    count(DISTINCT session_id) FILTER (day < DATE '2025-07-01') AS sessions,
    count(DISTINCT day) FILTER (day < DATE '2025-07-01') AS active_days,
    count(DISTINCT session_id) FILTER (day BETWEEN DATE '2025-06-24' AND DATE '2025-06-30') AS last_week_sessions,
    (count(DISTINCT session_id) FILTER (day >= DATE '2025-07-01') >= 80)::INTEGER AS label,
    if(('0x' || left(md5('42:' || customer_id), 8))::BIGINT % 100 < 80, 'train', 'test') AS split
FROM {{normalized_sessions}}
WHERE customer_id IS NOT NULL AND day BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
GROUP BY customer_id
HAVING active_days > 0
