WITH chosen AS (
    SELECT system_name, variable_name, value_type,
        value_type IN ('scalar', 'string')
            AND (variable_name LIKE '%RUN:MO%' OR variable_name LIKE 'RING.OPTICS:%') AS is_state
    FROM signal_catalog
    WHERE system_name = 'CTRL' AND (is_state OR value_type IN ('scalar', 'vector')
        AND (variable_name LIKE 'RING.%' OR variable_name LIKE 'MAG.%:MEASURED'))
), readings AS (
    SELECT variable_name, is_state, ts_ns, string_reading,
        coalesce(scalar_reading, list_sum(list_filter(vector_reading, lambda element: isfinite(element)))) AS reading
    FROM chosen JOIN typed_samples USING (system_name, variable_name, value_type)
), instants AS (
    SELECT run_no, ts_ns, bool_or(is_state) AS event_flag
    FROM runs JOIN readings ON ts_ns >= start_ns AND ts_ns < end_ns
    WHERE run_no IN (SELECT run_no FROM run_modes GROUP BY run_no HAVING count(*) >= 2)
    GROUP BY ALL
), cells AS (
    SELECT run_no, ts_ns, variable_name, reading, string_reading, event_flag
    FROM instants JOIN readings USING (ts_ns) WHERE NOT is_state
    UNION ALL
    SELECT run_no, ts_ns, variable_name, reading, string_reading, event_flag
    FROM (FROM instants, chosen WHERE is_state) ASOF JOIN readings USING (variable_name, ts_ns)
)
SELECT run_no, ts_ns, variable_name, reading, string_reading,
    max(string_reading) FILTER (variable_name = 'RUN:MODE') OVER (PARTITION BY run_no, ts_ns) AS mode_name, event_flag
FROM cells
