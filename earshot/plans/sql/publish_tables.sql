WITH kpi1 AS {{adoption_rate}}, kpi2 AS {{engagement_rate}}, kpi3 AS {{paid_share}}
SELECT 'kpi1' AS table_name, NULL::TIMESTAMP AS window_start,
       unnest(['customers_with_sessions', 'all_customers', 'session_adoption_rate_pct']) AS metric,
       unnest([customers_with_sessions, all_customers, session_adoption_rate_pct]) AS value
FROM kpi1
UNION ALL
SELECT 'kpi2', NULL, unnest(['engaged_users', 'active_users', 'engaged_users_pct']),
       unnest([engaged_users, active_users, engaged_users_pct])
FROM kpi2
UNION ALL
SELECT 'kpi3', NULL, unnest(['paid_active_customers', 'active_customers', 'paid_share_pct']),
       unnest([paid_active_customers, active_customers, paid_share_pct])
FROM kpi3
UNION ALL SELECT 'kpi_summary', NULL, metric, value FROM {{kpi_summary}}
UNION ALL SELECT 'sessions_5m', window_start, 'sessions', sessions FROM {{closed_windows}}
UNION ALL
SELECT 'sessions_alerts', window_start, unnest(['sessions', 'recent_avg', 'recent_p95', 'spike_flag']),
       unnest([sessions, recent_avg, recent_p95, spike_flag::INTEGER])
FROM {{newest_alert}}
