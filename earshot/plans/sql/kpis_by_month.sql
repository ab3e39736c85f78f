WITH users AS (
    SELECT date_trunc('month', day)::DATE AS month_start, customer_id, count(DISTINCT session_id) AS n
    FROM {{timed_sessions}}
    GROUP BY ALL
), months AS (
    SELECT month_start, count(*) AS active_users, count(*) FILTER (n >= 80) AS engaged_users
    FROM users
    GROUP BY month_start
), counts AS (
    SELECT
        *,
        (SELECT count(DISTINCT [customer_id]) FROM {{paying_periods}}
         WHERE sub_start_ts <= last_day(month_start) AND coalesce(sub_end_ts >= month_start, true)) AS paid_customers,
        (SELECT count(*) FROM {{customer_base}}) AS everyone
    FROM months
)
SELECT * EXCLUDE (everyone), {{percent active_users everyone}} AS session_adoption_rate_pct,
       {{percent engaged_users active_users}} AS engaged_users_pct,
       {{percent paid_customers active_users}} AS paid_share_pct
FROM counts
