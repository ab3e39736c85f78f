WITH weekly AS (
    SELECT customer_id, date_trunc('week', day)::DATE AS week_start,
           ['1 session', '2 sessions', '3+ sessions'][least(greatest(count(DISTINCT session_id), 1), 3)] AS bucket
    FROM {{timed_sessions}}
    GROUP BY 1, 2
), moves AS (
    SELECT coalesce(b.week_start, a.week_start + 7) AS week_start,
           coalesce(a.bucket, 'none') AS from_bucket, coalesce(b.bucket, 'none') AS to_bucket
    FROM weekly a
    FULL JOIN weekly b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.week_start + 7 = b.week_start
)
SELECT *, count(*) AS customers FROM moves WHERE week_start IN (SELECT week_start FROM weekly) GROUP BY ALL
