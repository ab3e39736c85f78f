SELECT *, {{percent engaged_users active_users}} AS engaged_users_pct
FROM (
    SELECT count(*) FILTER (sessions_in_window >= 80) AS engaged_users, count(*) AS active_users
    FROM {{sessions_per_user}}
)
