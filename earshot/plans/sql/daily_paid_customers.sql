WITH standing AS (
    SELECT
        calendar_date AS day, customer_id,
        bool_or(calendar_date BETWEEN first_day AND coalesce(last_day, calendar_date)) AS today,
        bool_or(calendar_date - 1 BETWEEN first_day AND coalesce(last_day, calendar_date)) AS yesterday
    FROM dates LEFT JOIN {{paying_periods}} ON first_day <= calendar_date
    GROUP BY ALL
)
SELECT day, count(customer_id) FILTER (today) AS paid_customers,
       count(customer_id) FILTER (today AND NOT yesterday) AS gained,
       count(customer_id) FILTER (yesterday AND NOT today) AS lost
FROM standing
GROUP BY day
