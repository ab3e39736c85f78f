-- The closed windows with their position and rate, and the true number of customers.
SELECT window_start, window_end, row_number() OVER (ORDER BY window_start) AS seq,
       sessions, customers, sessions / 5 AS sessions_per_min
FROM {{closed_windows}}
