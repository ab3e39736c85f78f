SELECT session_id, customer_id, start_timestamp, duration_seconds, device_type, client_info,
       make_timestamp(epoch_us(arrived_at)) AS arrived_at, ts AS session_start_ts
FROM {{window_sessions}}
