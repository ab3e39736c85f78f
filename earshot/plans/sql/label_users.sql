SELECT *, (sessions_in_window >= 80)::INTEGER AS label FROM {{sessions_per_user}}
