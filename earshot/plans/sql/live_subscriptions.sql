SELECT * EXCLUDE (first_day, last_day, in_window, is_paid, is_live) FROM {{flagged_subscriptions}} WHERE is_live
