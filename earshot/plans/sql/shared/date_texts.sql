-- Every readable date text in the sessions and subscriptions, with its instant in UTC.
WITH texts AS (
    SELECT start_timestamp AS raw FROM sessions
    UNION SELECT effective_start_date FROM subscriptions
    UNION SELECT effective_end_date FROM subscriptions
), parts AS (
    SELECT raw, regexp_extract(
        raw,
        '^ *(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
        ['ymd', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
    ) AS p
    FROM texts
), numbers AS (
    SELECT
        raw,
        TRY_CAST(p.ymd AS DATE) - DATE '1970-01-01' AS day_count,
        coalesce(TRY_CAST(p.h AS BIGINT) * 3600 + TRY_CAST(p.m AS BIGINT) * 60 + TRY_CAST(p.s AS BIGINT), 0) AS clock,
        left(p.fraction || '000000', 6)::BIGINT AS micros,
        coalesce(TRY_CAST(p.zone_h AS BIGINT) * 3600 + TRY_CAST(p.zone_m AS BIGINT) * 60, 0)
            * CASE p.sign WHEN '-' THEN -1 ELSE 1 END AS shift
    FROM parts
)
SELECT raw, make_timestamp((day_count * 86400 + clock - shift) * 1000000 + micros) AS ts
FROM numbers
WHERE abs(shift) <= 18 * 3600
  AND day_count * 86400 + clock - shift BETWEEN -62135596800 AND 253402300799
