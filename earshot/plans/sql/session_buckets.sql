SELECT ['1 session', '2 sessions', '3+ sessions'][least(greatest(sessions_in_window, 1), 3)] AS bucket,
       count(*) AS "count"
FROM {{sessions_per_user}}
GROUP BY bucket
