WITH wanted AS (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name
    UNION ALL SELECT 'sessions', unnest(['session_id', 'customer_id', 'session_start', 'start_time',
        'started_at', 'session_ts', 'ts', 'timestamp', 'start_timestamp'])
    UNION ALL SELECT 'subscriptions', unnest(['customer_id', 'effective_start_date',
        'effective_end_date', 'subscription_type', 'amount_paid', 'status'])
), null_counts AS (
    SELECT 'customers' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM customers) ON COLUMNS(*) INTO NAME column_name VALUE n_null)
    UNION ALL SELECT 'sessions', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM sessions) ON COLUMNS(*))
    UNION ALL SELECT 'subscriptions', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM subscriptions) ON COLUMNS(*))
)
SELECT table_name, column_name, data_type IS NOT NULL AS present,
       replace(lower(data_type), 'varchar', 'string') AS data_type, n_null
FROM wanted
LEFT JOIN information_schema.columns USING (table_name, column_name)
LEFT JOIN null_counts USING (table_name, column_name)
