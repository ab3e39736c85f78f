-- A spell begins where the day before is unpaid, and ends at the first end whose next day is unpaid.
WITH periods AS (
    SELECT DISTINCT customer_id, first_day, last_day, coalesce(last_day, DATE 'infinity') AS reach
    FROM {{paying_periods}}
    WHERE customer_id IS NOT NULL AND first_day <= coalesce(last_day, first_day)
), openings AS (
    SELECT DISTINCT customer_id, first_day FROM periods p
    WHERE NOT EXISTS (
        SELECT 1 FROM periods o WHERE o.customer_id = p.customer_id AND p.first_day - 1 BETWEEN o.first_day AND o.reach
    )
), closings AS (
    SELECT customer_id, last_day FROM periods p
    WHERE NOT EXISTS (
        SELECT 1 FROM periods o WHERE o.customer_id = p.customer_id AND p.last_day + 1 BETWEEN o.first_day AND o.reach
    )
), spells AS (
    SELECT *, (
        SELECT min(last_day) FROM closings c WHERE c.customer_id = o.customer_id AND c.last_day >= o.first_day
    ) AS last_day
    FROM openings o
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS spell_number, first_day, last_day,
       (first_day - lag(last_day) OVER w - 1)::INTEGER AS gap_days
FROM spells
WINDOW w AS (PARTITION BY customer_id ORDER BY first_day)
