WITH users AS (
    SELECT sessions_in_window AS n, customer_id IN {{paid_customers}} AS paid FROM {{sessions_per_user}}
), cutoffs AS (
    SELECT min_sessions, count(*) FILTER (n = min_sessions) AS users_at_cutoff, count(*) AS engaged_users,
           count(*) FILTER (paid) AS paid_engaged_users, (SELECT count(*) FROM users) AS everyone
    FROM (SELECT DISTINCT n AS min_sessions FROM users) JOIN users ON n >= min_sessions
    GROUP BY min_sessions
)
SELECT * EXCLUDE (everyone), {{percent engaged_users everyone}} AS engaged_users_pct,
       {{percent paid_engaged_users engaged_users}} AS paid_share_pct
FROM cutoffs
