-- Whom the lapse model scores, with the single figure that it has to keep up with.
SELECT
    customer_id, split,
    (count(*) FILTER (day BETWEEN DATE '2025-09-01' AND DATE '2025-09-14') = 0)::INTEGER AS label,
    DATE '2025-09-01' - max(day) FILTER (day < DATE '2025-09-01') AS rival
FROM {{split_users}} JOIN {{timed_sessions}} USING (customer_id)
GROUP BY customer_id, split
