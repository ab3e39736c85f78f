WITH s AS {{timed_sessions}}, arrivals AS (
    SELECT arrived_at, max(max(ts)) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM s
    GROUP BY arrived_at
), counts AS (
    SELECT delay_minutes, (SELECT count(*) FROM s) AS timed_rows,
           count(window_start) AS lost_rows, count(DISTINCT window_start) AS windows_hit
    FROM (VALUES (5), (15), (60), (360), (1440), (4320)) delays(delay_minutes)
    LEFT JOIN (s JOIN arrivals USING (arrived_at))
        ON epoch_us(seen) - epoch_us(window_start) >= (delay_minutes + 5)::BIGINT * 60000000
    GROUP BY delay_minutes
)
SELECT *, {{percent lost_rows timed_rows}} AS lost_pct FROM counts
