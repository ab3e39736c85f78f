SELECT 'kpi1' AS table_name, count(*) AS n_rows, max(session_adoption_rate_pct) AS headline FROM {{adoption_rate}}
UNION ALL SELECT 'kpi2', count(*), max(engaged_users_pct) FROM {{engagement_rate}}
UNION ALL SELECT 'kpi3', count(*), max(paid_share_pct) FROM {{paid_share}}
UNION ALL SELECT 'kpi_summary', count(*), sum(value) FROM {{kpi_summary}}
UNION ALL SELECT 'sessions_5m', count(*), sum(sessions)::DOUBLE FROM {{closed_windows}}
UNION ALL SELECT 'sessions_alerts', count(*), max(recent_p95) FROM {{newest_alert}}
