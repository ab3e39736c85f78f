WITH counts AS (
    SELECT
        customer_id, (SELECT threshold FROM {{best_threshold}}) AS threshold,
        count(DISTINCT session_id) FILTER (day <= DATE '2025-08-31') AS previous_sessions,
        count(DISTINCT session_id) FILTER (day >= DATE '2025-07-15') AS sessions_in_window
    FROM {{normalized_sessions}}
    WHERE day BETWEEN DATE '2025-07-01' AND DATE '2025-09-14'
    GROUP BY customer_id
)
SELECT *, (previous_sessions >= threshold)::INTEGER AS previous_prediction,
       (sessions_in_window >= threshold)::INTEGER AS prediction
FROM counts
