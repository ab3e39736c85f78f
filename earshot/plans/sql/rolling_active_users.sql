WITH visits AS (
    SELECT DISTINCT [customer_id] AS who, day FROM {{timed_sessions}}
), counts AS (
    SELECT d.day, count(DISTINCT who) FILTER (v.day = d.day) AS daily_users,
           count(DISTINCT who) FILTER (v.day > d.day - 7) AS weekly_users, count(DISTINCT who) AS monthly_users
    FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day BETWEEN d.day - 29 AND d.day
    GROUP BY d.day
)
SELECT *, {{percent daily_users monthly_users}} AS stickiness_pct FROM counts
