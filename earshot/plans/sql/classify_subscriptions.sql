SELECT subscription_id, customer_id, sub_start_ts, sub_end_ts, has_period, in_window, is_paid, is_live,
       in_window AND is_paid AND is_live AS qualifies
FROM {{flagged_subscriptions}}
