WITH users AS (
    SELECT * EXCLUDE (bucket), (SELECT threshold FROM {{best_threshold}}) AS threshold FROM {{split_users}}
)
SELECT *, (sessions_in_window >= threshold)::INTEGER AS prediction, CASE WHEN split = 'test'
    THEN sessions_in_window / greatest(max(sessions_in_window) OVER (PARTITION BY split), 1) END AS probability_like
FROM users
