WITH parts AS (
    SELECT typed, regexp_extract(
        typed,
        '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS part
    FROM (SELECT DISTINCT unnest([t0_text, t1_text]) AS typed FROM extract_requests)
), instants AS (
    SELECT typed, CASE WHEN regexp_full_match(typed, '\d+') THEN TRY_CAST(typed AS BIGINT) ELSE TRY_CAST(
        epoch_us(TRY_CAST(part.clock AS TIMESTAMP))::HUGEINT * 1000 + rpad(coalesce(part.fraction, ''), 9, '0')::BIGINT
            - coalesce(TRY_CAST(part.sign || part.hours AS BIGINT) * 60 + TRY_CAST(part.sign || part.minutes AS BIGINT), 0)
                * 60000000000
        AS BIGINT) END AS ns
    FROM parts
)
SELECT request_id, coalesce(system_name, 'CTRL') AS system_name, t0.ns AS t0_ns, t1.ns AS t1_ns,
    CASE
        WHEN coalesce(len(patterns), 0) = 0 THEN 'no_patterns'
        WHEN list_count(patterns) < len(patterns) THEN 'null_pattern'
        WHEN t0.ns IS NULL OR t1.ns IS NULL THEN 'bad_time'
        WHEN t0.ns >= t1.ns THEN 'bad_window'
        ELSE 'ok'
    END AS status
FROM extract_requests LEFT JOIN instants t0 ON t0.typed = t0_text LEFT JOIN instants t1 ON t1.typed = t1_text
