-- The rows that a stream can use, with its watermark after it has read all of them.
SELECT *, max(ts) OVER () - INTERVAL 1 HOUR AS watermark, window_start + INTERVAL 5 MINUTE AS window_end
FROM {{normalized_sessions}}
WHERE ts >= TIMESTAMP '1970-01-01'
