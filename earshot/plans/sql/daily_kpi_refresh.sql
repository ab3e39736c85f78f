WITH runs (run_number, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-08-29'), (2, TIMESTAMP '2025-08-30'), (3, TIMESTAMP '2025-08-31'),
           (4, TIMESTAMP '2025-09-01'), (5, TIMESTAMP 'infinity')
), loaded AS (
    SELECT run_number, customer_id, count(DISTINCT session_id) AS n
    FROM runs JOIN {{window_sessions}} ON make_timestamp(epoch_us(arrived_at)) < cutoff
    GROUP BY ALL
), counts AS (
    SELECT run_number, count(n) AS active_users, count(*) FILTER (n >= 80) AS engaged_users,
           (SELECT count(*) FROM {{customer_base}}) AS everyone, (SELECT count(*) FROM {{paid_customers}}) AS payers
    FROM runs LEFT JOIN loaded USING (run_number)
    GROUP BY run_number
)
SELECT run_number, active_users, engaged_users, {{percent active_users everyone}} AS session_adoption_rate_pct,
       {{percent engaged_users active_users}} AS engaged_users_pct, {{percent payers active_users}} AS paid_share_pct
FROM counts
