WITH s AS {{timed_sessions}}, users AS (
    SELECT d.day, s.customer_id, count(DISTINCT s.session_id) AS n
    FROM (SELECT DISTINCT day FROM s) d JOIN s ON s.day BETWEEN d.day - 61 AND d.day
    GROUP BY ALL
)
SELECT *, {{percent engaged_users active_users}} AS engaged_users_pct
FROM (SELECT day, count(*) FILTER (n >= 80) AS engaged_users, count(*) AS active_users FROM users GROUP BY day)
