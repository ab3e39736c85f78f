SELECT session_id, customer_id, start_timestamp, ts AS session_start_ts, duration_seconds, device_type, client_info,
       make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM {{normalized_sessions}}
