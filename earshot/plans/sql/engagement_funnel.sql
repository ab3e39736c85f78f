WITH people AS {{customer_profile}}, stages AS (
    SELECT 1 AS stage_number, 'registered' AS stage, count(*) AS customers FROM people WHERE registered
    UNION ALL SELECT 2, 'active', count(*) FROM people WHERE registered AND active
    UNION ALL SELECT 3, 'engaged', count(*) FROM people WHERE registered AND engaged
    UNION ALL SELECT 4, 'paid', count(*) FROM people WHERE registered AND engaged AND paid
)
SELECT stage_number, stage, customers, {{percent customers everyone}} AS pct_of_registered,
       {{percent customers earlier}} AS pct_of_previous
FROM (SELECT *, max(customers) OVER () AS everyone, lag(customers) OVER (ORDER BY stage_number) AS earlier FROM stages)
