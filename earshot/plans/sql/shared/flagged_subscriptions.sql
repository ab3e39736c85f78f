-- Every subscriptions row with its period, the days it covers, and the tests of the paid share.
SELECT
    *,
    sub_start_ts::DATE AS first_day,
    sub_end_ts::DATE AS last_day,
    has_period AND sub_start_ts <= TIMESTAMP '2025-08-31'
        AND coalesce(sub_end_ts >= TIMESTAMP '2025-07-01', true) AS in_window,
    coalesce(NOT contains(lower(subscription_type), 'free'), amount_paid > 0, false) AS is_paid,
    coalesce(lower(status) IN ('active', 'trialing'), true) AS is_live
FROM {{normalize_subscriptions}}
