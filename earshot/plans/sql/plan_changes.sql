WITH periods AS (
    SELECT *, coalesce(nullif(lower(trim(subscription_type, ' ')), ''), 'unknown') AS plan
    FROM {{flagged_subscriptions}}
    WHERE has_period AND customer_id IS NOT NULL
), turning_points AS (
    SELECT customer_id, first_day AS day FROM periods
    UNION SELECT customer_id, last_day + 1 FROM periods WHERE last_day < DATE '9999-12-31'
), held AS (
    SELECT t.customer_id, day, coalesce(first(plan ORDER BY sub_start_ts DESC, plan), 'none') AS to_plan
    FROM turning_points t
    LEFT JOIN periods p ON p.customer_id = t.customer_id AND first_day <= day AND coalesce(last_day, DATE '9999-12-31') >= day
    GROUP BY t.customer_id, day
), moves AS (
    SELECT *, lag(to_plan, 1, 'none') OVER (PARTITION BY customer_id ORDER BY day) AS from_plan FROM held
)
SELECT date_trunc('month', day)::DATE AS month_start, from_plan, to_plan, count(*) AS changes
FROM moves
WHERE from_plan <> to_plan
GROUP BY ALL
