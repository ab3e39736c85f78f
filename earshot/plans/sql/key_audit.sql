WITH children AS (
    SELECT 'sessions' AS table_name, 'customer_id' AS column_name, 'customers' AS parent_table, customer_id AS id FROM sessions
    UNION ALL SELECT 'subscriptions', 'customer_id', 'customers', customer_id FROM subscriptions
    UNION ALL SELECT 'session_events', 'customer_id', 'customers', customer_id FROM session_events
    UNION ALL SELECT 'session_events', 'session_id', 'sessions', session_id FROM session_events
    UNION ALL SELECT 'session_events', 'track_id', 'tracks', track_id FROM session_events
    UNION ALL SELECT 'tracks', 'artist_id', 'artists', artist_id FROM tracks
), parents AS (
    SELECT 'customers' AS parent_table, customer_id AS id, count(*) AS n FROM customers GROUP BY 2
    UNION ALL SELECT 'sessions', session_id, count(*) FROM sessions GROUP BY 2
    UNION ALL SELECT 'tracks', track_id, count(*) FROM tracks GROUP BY 2
    UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY 2
), links (table_name, column_name, parent_table) AS (
    VALUES ('sessions', 'customer_id', 'customers'), ('subscriptions', 'customer_id', 'customers'),
           ('session_events', 'customer_id', 'customers'), ('session_events', 'session_id', 'sessions'),
           ('session_events', 'track_id', 'tracks'), ('tracks', 'artist_id', 'artists')
)
SELECT
    links.*,
    count(children.table_name) AS n_rows,
    count(children.table_name) - count(id) AS n_null,
    count(id) FILTER (n IS NULL) AS n_orphan_rows,
    count(DISTINCT id) FILTER (n IS NULL) AS n_orphan_ids,
    count(id) FILTER (n > 1) AS n_ambiguous_rows
FROM links
LEFT JOIN children USING (table_name, column_name, parent_table)
LEFT JOIN parents USING (parent_table, id)
GROUP BY ALL
