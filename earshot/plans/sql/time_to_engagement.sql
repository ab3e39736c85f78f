WITH waits AS (
    SELECT (engaged_at::DATE - active_on)::INTEGER AS days_to_engage
    FROM {{stream_engaged_users}} e
    JOIN (SELECT customer_id, min(day) AS active_on FROM {{window_sessions}} GROUP BY customer_id) a
        ON a.customer_id IS NOT DISTINCT FROM e.customer_id
), counts AS (
    SELECT days_to_engage, count(*) AS users, (sum(count(*)) OVER (ORDER BY days_to_engage))::BIGINT AS engaged_by_then,
           (SELECT count(*) FROM waits) AS everyone
    FROM waits
    WHERE days_to_engage IS NOT NULL
    GROUP BY days_to_engage
)
SELECT * EXCLUDE (everyone), {{percent engaged_by_then everyone}} AS engaged_pct FROM counts
