WITH sizes AS (
    SELECT 'customers' AS table_name, count(*) AS n_rows FROM customers
    UNION ALL SELECT 'artists', count(*) FROM artists
    UNION ALL SELECT 'dates', count(*) FROM dates
    UNION ALL SELECT 'sessions', count(*) FROM sessions
    UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
    UNION ALL SELECT 'tracks', count(*) FROM tracks
)
SELECT table_name, n_rows, count(*)::INTEGER AS n_columns
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY ALL
