SELECT window_start, window_end, sessions FROM {{traffic_windows}} ORDER BY window_start DESC LIMIT 12
