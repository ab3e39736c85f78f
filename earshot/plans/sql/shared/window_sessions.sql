-- The sessions rows that start in the analysis window.
SELECT * FROM {{normalized_sessions}} WHERE day BETWEEN DATE '2025-07-01' AND DATE '2025-08-31'
