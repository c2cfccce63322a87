WITH held AS (
    SELECT *, lead(ts_ns, 1, 9223372036854775807) OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns) AS until_ns
    FROM string_samples WHERE variable_name LIKE '%:STATUS'
)
SELECT run_no, system_name, variable_name, reading AS status,
    sum(least(until_ns, end_ns) - greatest(ts_ns, start_ns))::BIGINT AS dwell_ns,
    dwell_ns / (end_ns - start_ns) AS run_share
FROM held JOIN runs ON ts_ns < end_ns AND until_ns > start_ns
WHERE end_ns > start_ns
GROUP BY run_no, start_ns, end_ns, system_name, variable_name, reading
