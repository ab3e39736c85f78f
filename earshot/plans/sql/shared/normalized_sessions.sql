-- Every sessions row with its start time ts, its day and the start of its 5-minute window.
SELECT *, ts::DATE AS day, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start
FROM (
    SELECT s.*, e.unit, coalesce(e.ts, d.ts) AS ts
    FROM (
        SELECT *, CASE WHEN regexp_full_match(start_timestamp, '[0-9]+')
            THEN TRY_CAST(start_timestamp AS BIGINT) END AS start_epoch
        FROM sessions
    ) s
    LEFT JOIN {{epochs}} e ON e.raw = s.start_epoch
    LEFT JOIN {{date_texts}} d ON d.raw = s.start_timestamp
)
