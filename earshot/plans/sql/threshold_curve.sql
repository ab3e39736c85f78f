WITH people AS {{june_customers}}, cells AS (
    SELECT threshold, count(*) FILTER (label = 1) AS tp, count(*) FILTER (label = 0) AS fp
    FROM (SELECT DISTINCT sessions AS threshold FROM people) JOIN people ON sessions >= threshold
    GROUP BY threshold
), wins AS (
    SELECT (SELECT avg((sign(p.sessions - n.sessions) + 1) / 2) FROM people n WHERE n.label = 0) AS won
    FROM people p
    WHERE label = 1
)
SELECT *, tp / (tp + fp) AS "precision", coalesce(tp / nullif(max(tp) OVER (), 0), 0) AS recall,
       coalesce(fp / nullif(max(fp) OVER (), 0), 0) AS false_positive_rate, (SELECT avg(won) FROM wins) AS roc_auc
FROM cells
