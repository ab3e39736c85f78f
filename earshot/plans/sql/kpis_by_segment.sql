WITH members AS (
    SELECT p.*,
           coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS country,
           coalesce(nullif(lower(trim(signup_channel, ' ')), ''), 'unknown') AS signup_channel
    FROM customers JOIN {{customer_profile}} p USING (customer_id)
), counts AS (
    SELECT
        country, signup_channel,
        count(DISTINCT customer_id) AS all_customers,
        count(DISTINCT customer_id) FILTER (active) AS active_users,
        count(DISTINCT customer_id) FILTER (engaged) AS engaged_users,
        count(DISTINCT customer_id) FILTER (active AND paid) AS paid_active_customers
    FROM members
    GROUP BY CUBE (country, signup_channel)
)
SELECT *, {{percent active_users all_customers}} AS session_adoption_rate_pct,
       {{percent engaged_users active_users}} AS engaged_users_pct,
       {{percent paid_active_customers active_users}} AS paid_share_pct
FROM counts
