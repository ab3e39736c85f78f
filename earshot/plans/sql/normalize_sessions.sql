SELECT session_id, customer_id, start_timestamp, ts AS session_start_ts FROM {{normalized_sessions}}
