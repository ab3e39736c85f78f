-- An hour peaks as it opens or as a session begins, so the running sessions are counted at those moments.
WITH spans AS (
    SELECT date_trunc('second', ts) AS began, began + to_seconds(max(duration_seconds)) AS ended
    FROM {{timed_sessions}}
    GROUP BY customer_id, session_id, began
), moments AS (
    SELECT unnest(range(TIMESTAMP '2025-07-01', TIMESTAMP '2025-09-01', INTERVAL 1 HOUR)) AS moment
    UNION SELECT began FROM spans WHERE began::DATE BETWEEN DATE '2025-07-01' AND DATE '2025-08-31'
), levels AS (
    SELECT moment, count(began) AS n FROM moments LEFT JOIN spans ON began <= moment AND moment < ended GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, max(n) AS peak_sessions, first(moment ORDER BY n DESC, moment) AS peak_at
FROM levels
GROUP BY hour_start
