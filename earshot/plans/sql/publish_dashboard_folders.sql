WITH early_rows AS (FROM sessions WHERE arrived_at < TIMESTAMPTZ '2025-08-01 00:00:00+00')
SELECT publication, unnest(['parquet', 'orc']) AS format, table_name, table_name AS path, n_rows, headline
FROM (
    (WITH sessions AS (FROM early_rows) SELECT 1 AS publication, * FROM {{full_run}})
    UNION ALL SELECT 2, * FROM {{full_run}}
)
