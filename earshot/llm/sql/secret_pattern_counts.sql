-- How many secrets each fixed pattern finds in each document, for checking the scan on DuckDB.
WITH matches AS (
    SELECT
        doc_id,
        regexp_extract_all(text, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1) AS assigned,
        regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS keys,
        regexp_extract_all(text, '[0-9a-f]+') AS digits
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT
    doc_id,
    len([found FOR found IN assigned IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN keys IF length(found) >= 20]) AS n_access,
    len([found FOR found IN digits IF length(found) >= 24]) AS n_hex
FROM matches
