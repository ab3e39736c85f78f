-- Every epoch in the sessions and events, with its unit and, if it has one, its instant in UTC.
WITH numbers AS (
    SELECT TRY_CAST(start_timestamp AS BIGINT) AS raw FROM sessions
    UNION SELECT ts FROM session_events
), units AS (
    SELECT raw, CASE
        WHEN raw > 1000000000000000000 THEN 'ns'
        WHEN raw > 1000000000000000 THEN 'us'
        WHEN raw > 1000000000000 THEN 'ms'
        ELSE 's' END AS unit
    FROM numbers
    WHERE raw IS NOT NULL
), scaled AS (
    SELECT *, raw::HUGEINT * CASE unit WHEN 'ns' THEN 1 WHEN 'us' THEN 1000 WHEN 'ms' THEN 1000000 ELSE 1000000000 END // 1000 AS micros
    FROM units
)
SELECT raw, unit, make_timestamp(
    (CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999 THEN micros END)::BIGINT
) AS ts
FROM scaled
