WITH best AS {{best_threshold}}, cells AS (
    SELECT
        (SELECT threshold FROM best) AS threshold, (SELECT f1 FROM best) AS train_f1,
        count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction > label) AS fp,
        count(*) FILTER (prediction = 0 AND label = 0) AS tn, count(*) FILTER (prediction < label) AS fn
    FROM {{engagement_classifier}}
    WHERE split = 'test'
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy
FROM cells
