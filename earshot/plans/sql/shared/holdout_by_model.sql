-- Needs examples (model, x, label, split) and models (model): each model's fit and test counts.
WITH candidates AS (
    SELECT DISTINCT model, xs[(unnest(range(1, 20)) * len(xs) + 19) // 20] AS cut
    FROM (SELECT model, list(x ORDER BY x) AS xs FROM examples WHERE split = 'train' GROUP BY model)
), scores AS (
    SELECT model, cut, 2 * count(*) FILTER (x >= cut AND label = 1)
        / (count(*) FILTER (x >= cut) + count(*) FILTER (label = 1)) AS score
    FROM candidates JOIN examples USING (model)
    WHERE split = 'train'
    GROUP BY model, cut
), best AS (
    SELECT model, coalesce(first(cut ORDER BY score DESC, cut), 80)::DOUBLE AS threshold, coalesce(max(score), 0) AS train_f1
    FROM models LEFT JOIN scores USING (model)
    GROUP BY model
), cells AS (
    SELECT
        model, threshold, train_f1,
        count(*) FILTER (x >= threshold AND label = 1) AS tp, count(*) FILTER (x >= threshold AND label = 0) AS fp,
        count(*) FILTER (x < threshold AND label = 0) AS tn, count(*) FILTER (x < threshold AND label = 1) AS fn
    FROM best LEFT JOIN (SELECT * FROM examples WHERE split = 'test') USING (model)
    GROUP BY ALL
)
SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM cells
