WITH spacings AS (
    SELECT system_name, variable_name, ts_ns AS start_ns,
        lead(ts_ns) OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns) AS end_ns, end_ns - ts_ns AS gap_ns
    FROM scalar_samples QUALIFY end_ns IS NOT NULL
), usual AS (
    SELECT system_name, variable_name, list(gap_ns ORDER BY gap_ns)[(count(*) + 1) // 2] AS usual_ns
    FROM spacings GROUP BY ALL
)
SELECT * FROM spacings JOIN usual USING (system_name, variable_name) WHERE gap_ns > 10 * usual_ns::HUGEINT
