SELECT * FROM {{sessions_per_user}} WHERE sessions_in_window >= 80
