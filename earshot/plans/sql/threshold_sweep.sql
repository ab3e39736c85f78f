WITH train AS (
    SELECT sessions_in_window AS x, label FROM {{split_users}} WHERE split = 'train'
), candidates AS (
    SELECT DISTINCT xs[(unnest(range(1, 20)) * len(xs) + 19) // 20] AS cut
    FROM (SELECT list(x ORDER BY x) AS xs FROM train)
), cells AS (
    SELECT
        cut::DOUBLE AS threshold,
        count(*) FILTER (x >= cut AND label = 1) AS tp, count(*) FILTER (x >= cut AND label = 0) AS fp,
        count(*) FILTER (x < cut AND label = 0) AS tn, count(*) FILTER (x < cut AND label = 1) AS fn
    FROM (SELECT *, unnest((SELECT list(cut) FROM candidates)) AS cut FROM train)
    GROUP BY cut
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, (tp + tn) / (tp + fp + tn + fn) AS accuracy
FROM cells
