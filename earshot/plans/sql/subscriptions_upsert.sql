SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at)
FROM subscriptions
WHERE subscription_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY updated_at DESC NULLS LAST, effective_end_date DESC NULLS LAST, status DESC NULLS LAST,
        subscription_type DESC NULLS LAST, amount_paid DESC NULLS LAST, effective_start_date DESC NULLS LAST,
        customer_id DESC NULLS LAST
)
