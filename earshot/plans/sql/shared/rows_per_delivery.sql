-- The usable and the late rows of each monthly delivery.
SELECT delivery AS run_number, count(*) AS usable, count(*) FILTER (is_late) AS rows_late
FROM {{delivered_sessions}}
GROUP BY delivery
