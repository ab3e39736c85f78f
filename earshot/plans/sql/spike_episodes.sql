WITH flagged AS (
    SELECT *, window_start IS DISTINCT FROM lag(window_end) OVER (ORDER BY window_start) AS opens
    FROM {{spike_history}}
    WHERE spike_flag
)
SELECT
    min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS n_windows,
    sum(sessions)::BIGINT AS sessions, max(sessions) AS peak_sessions, arg_min(recent_avg, window_start) AS baseline_avg
FROM (SELECT *, sum(opens::INTEGER) OVER (ORDER BY window_start) AS episode FROM flagged)
GROUP BY episode
