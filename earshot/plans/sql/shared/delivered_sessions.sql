-- The usable rows in three monthly deliveries, each marked late if its window had closed by then.
WITH numbered AS (
    SELECT *, CASE
        WHEN arrived_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1
        WHEN arrived_at < TIMESTAMPTZ '2025-08-01 00:00:00+00' THEN 2
        ELSE 3 END AS delivery
    FROM {{streamed_sessions}}
)
SELECT *, coalesce(
    window_end <= (SELECT max(ts) FROM numbered e WHERE e.delivery < n.delivery) - INTERVAL 1 HOUR, false
) AS is_late
FROM numbered n
