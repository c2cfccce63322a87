WITH held AS (
    SELECT *, lead(ts_ns, 1, 9223372036854775807) OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns) AS until_ns
    FROM scalar_samples
), shared AS (
    SELECT *, least(until_ns, end_ns) - greatest(ts_ns, start_ns) AS length_ns
    FROM held JOIN runs ON ts_ns < end_ns AND until_ns > start_ns
    WHERE end_ns > start_ns
)
SELECT run_no, system_name, variable_name, sum(length_ns)::BIGINT AS covered_ns,
    sum(reading * length_ns) / sum(length_ns) AS weighted_mean
FROM shared GROUP BY ALL
