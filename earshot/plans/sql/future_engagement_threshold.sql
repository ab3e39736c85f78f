WITH models AS (SELECT unnest(['sessions', 'active_days', 'last_week_sessions']) AS model), examples AS (
    SELECT unnest(['sessions', 'active_days', 'last_week_sessions']) AS model,
           unnest([sessions, active_days, last_week_sessions]) AS x, label, split
    FROM {{june_customers}}
)
SELECT model AS feature, * EXCLUDE (model) FROM {{holdout_by_model}}
