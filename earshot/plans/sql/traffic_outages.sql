WITH numbered AS (
    SELECT *, count(*) FILTER (sessions > 0) OVER (ORDER BY window_start) AS silence
    FROM {{seasonal_traffic_anomalies}}
)
SELECT min(window_start) AS outage_start, max(window_start) + INTERVAL 5 MINUTE AS outage_end,
       count(*) AS n_windows, round(sum(baseline_avg), 2) AS expected_sessions
FROM numbered
WHERE sessions = 0
GROUP BY silence
HAVING expected_sessions >= 20
