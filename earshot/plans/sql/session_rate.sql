SELECT window_start, window_end, sessions, sessions / 5 AS sessions_per_min FROM {{traffic_windows}}
