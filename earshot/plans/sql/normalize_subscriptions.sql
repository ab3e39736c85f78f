WITH texts AS {{date_texts}}
SELECT
    s.* REPLACE (make_timestamp(epoch_us(s.updated_at)) AS updated_at),
    opening.ts AS sub_start_ts,
    closing.ts AS sub_end_ts,
    opening.ts IS NOT NULL AND (s.effective_end_date IS NULL OR closing.ts IS NOT NULL) AS has_period
FROM subscriptions s
LEFT JOIN texts opening ON opening.raw = s.effective_start_date
LEFT JOIN texts closing ON closing.raw = s.effective_end_date
