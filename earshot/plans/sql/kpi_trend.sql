WITH days AS (
    SELECT DATE '2025-07-01' + n::INTEGER AS day FROM range(62) r(n)
), to_date AS (
    SELECT d.day, s.customer_id, count(DISTINCT s.session_id) AS n
    FROM days d JOIN {{window_sessions}} s ON s.day <= d.day
    GROUP BY ALL
), counts AS (
    SELECT
        day,
        (SELECT count(*) FROM to_date t WHERE t.day = d.day) AS active_users,
        (SELECT count(*) FROM to_date t WHERE t.day = d.day AND n >= 80) AS engaged_users,
        (SELECT count(DISTINCT [customer_id]) FROM {{paying_periods}} WHERE in_window AND sub_start_ts <= d.day) AS paid_customers,
        (SELECT count(*) FROM {{customer_base}}) AS everyone
    FROM days d
)
SELECT * EXCLUDE (everyone), {{percent active_users everyone}} AS session_adoption_rate_pct,
       {{percent engaged_users active_users}} AS engaged_users_pct,
       {{percent paid_customers active_users}} AS paid_share_pct
FROM counts
