WITH plans AS (
    SELECT *, coalesce(nullif(lower(trim(subscription_type, ' ')), ''), 'unknown') AS plan
    FROM {{flagged_subscriptions}}
    WHERE has_period AND is_live
), attributed AS (
    SELECT day, customer_id, coalesce((
        SELECT plan FROM plans p
        WHERE p.customer_id = s.customer_id AND s.day BETWEEN first_day AND coalesce(last_day, s.day)
        ORDER BY sub_start_ts DESC, plan
        LIMIT 1
    ), 'none') AS plan
    FROM {{timed_sessions}} s
)
SELECT day, plan, count(*) AS sessions, count(DISTINCT customer_id) AS customers FROM attributed GROUP BY ALL
