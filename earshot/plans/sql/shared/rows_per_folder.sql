-- The rows that belong in each folder of the dated tree.
SELECT strftime(arrived_at, '%Y/%m') AS folder, count(*) AS n_rows FROM {{read_tree}} GROUP BY folder
