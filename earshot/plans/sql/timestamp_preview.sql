SELECT (row_number() OVER (ORDER BY start_timestamp NULLS FIRST))::INTEGER AS seq,
       start_timestamp, ts AS session_start_ts
FROM {{normalized_sessions}}
QUALIFY seq <= 10
