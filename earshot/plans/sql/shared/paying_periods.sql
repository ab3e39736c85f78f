-- The subscriptions rows that are paid and live and have a period.
SELECT * FROM {{flagged_subscriptions}} WHERE has_period AND is_paid AND is_live
