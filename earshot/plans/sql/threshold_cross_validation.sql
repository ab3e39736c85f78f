WITH models AS (SELECT unnest(range(5)) AS model), examples AS (
    SELECT model, sessions_in_window AS x, label, if(bucket // 20 = model, 'test', 'train') AS split
    FROM (SELECT *, unnest(range(5)) AS model FROM {{split_users}})
)
SELECT model::INTEGER AS fold, * EXCLUDE (model) FROM {{holdout_by_model}}
