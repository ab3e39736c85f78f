SELECT 'Session Adoption Rate (%)' AS metric, session_adoption_rate_pct AS value FROM {{adoption_rate}}
UNION ALL SELECT 'Engaged Users ≥80 Sessions (%)', engaged_users_pct FROM {{engagement_rate}}
UNION ALL SELECT 'Paid Share (%)', paid_share_pct FROM {{paid_share}}
