WITH activity AS (
    SELECT day, customer_id, count(DISTINCT session_id) AS sessions FROM {{timed_sessions}} GROUP BY ALL
), versions AS (
    SELECT
        customer_id, coalesce(make_timestamp(epoch_us(updated_at)), TIMESTAMP '-infinity') AS written,
        coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS country,
        coalesce(nullif(lower(trim(signup_channel, ' ')), ''), 'unknown') AS signup_channel
    FROM customers
)
SELECT
    day, a.customer_id, sessions,
    EXISTS (
        FROM {{paying_periods}} p WHERE p.customer_id = a.customer_id AND day BETWEEN first_day AND coalesce(last_day, day)
    ) AS paid,
    coalesce(v.country, 'unknown') AS country,
    coalesce(v.signup_channel, 'unknown') AS signup_channel,
    CASE WHEN calendar_date IS NULL THEN 'unknown' WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend'
         ELSE 'workday' END AS day_kind
FROM activity a
LEFT JOIN versions v ON v.customer_id = a.customer_id AND written < day + 1
LEFT JOIN dates ON calendar_date = day
QUALIFY row_number() OVER (PARTITION BY day, a.customer_id ORDER BY written DESC, v.country, v.signup_channel) = 1
