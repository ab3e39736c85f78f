WITH uses AS (
    SELECT * FROM {{window_events}} WHERE feature <> '' AND customer_id IS NOT NULL
), counts AS (
    SELECT
        feature, count(DISTINCT event_id) AS n_events, count(DISTINCT customer_id) AS users,
        count(DISTINCT customer_id) FILTER (engaged) AS engaged_users,
        count(DISTINCT customer_id) FILTER (paid) AS paid_users,
        (SELECT count(DISTINCT customer_id) FROM uses) AS everyone
    FROM uses LEFT JOIN {{customer_profile}} USING (customer_id)
    GROUP BY feature
)
SELECT feature, n_events, users, {{percent users everyone}} AS adoption_pct, engaged_users, paid_users FROM counts
