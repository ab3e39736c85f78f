-- The sessions rows that have a start time.
SELECT * FROM {{normalized_sessions}} WHERE ts IS NOT NULL
