WITH windows(opens, closes) AS (
    VALUES (DATE '2025-07-01', DATE '2025-08-31'), (DATE '2025-07-15', DATE '2025-09-14')
), users AS (
    SELECT opens, customer_id, count(*) AS n_rows, count(DISTINCT session_id) AS n
    FROM windows JOIN {{timed_sessions}} ON day BETWEEN opens AND closes
    GROUP BY ALL
), counts AS (
    SELECT
        opens AS first_day, closes AS last_day,
        coalesce(sum(n_rows), 0)::BIGINT AS session_rows, count(n) AS active_users, count(*) FILTER (n >= 80) AS engaged_users,
        (SELECT count(DISTINCT [customer_id]) FROM {{paying_periods}}
         WHERE sub_start_ts <= closes AND coalesce(sub_end_ts >= opens, true)) AS paid_customers,
        (SELECT count(*) FROM {{customer_base}}) AS everyone
    FROM windows LEFT JOIN users USING (opens)
    GROUP BY opens, closes
)
SELECT * EXCLUDE (everyone), {{percent active_users everyone}} AS session_adoption_rate_pct,
       {{percent engaged_users active_users}} AS engaged_users_pct,
       {{percent paid_customers active_users}} AS paid_share_pct
FROM counts
