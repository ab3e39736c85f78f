SELECT
    table_name,
    CASE WHEN is_missing THEN 'missing' WHEN instant IS NULL THEN 'unreadable' ELSE spelling END AS time_format,
    time_column, count(*) AS n_rows, min(instant) AS first_time, max(instant) AS last_time
FROM (
    SELECT 'sessions' AS table_name, 'start_timestamp' AS time_column, start_timestamp IS NULL AS is_missing,
           coalesce(unit, 'text') AS spelling, ts AS instant
    FROM {{normalized_sessions}}
    UNION ALL
    SELECT 'session_events', 'ts', v.ts IS NULL, e.unit, e.ts
    FROM session_events v LEFT JOIN {{epochs}} e ON e.raw = v.ts
    UNION ALL
    SELECT 'archived_events', 'started_at', started_at IS NULL, 'native', make_timestamp(epoch_us(started_at))
    FROM archived_events
)
GROUP BY ALL
