WITH last_run AS (
    FROM runs WHERE end_ns IS NOT NULL ORDER BY end_ns DESC, run_no DESC LIMIT 1
), chosen AS (
    SELECT system_name, variable_name, value_type,
        value_type IN ('scalar', 'string') AND (variable_name LIKE '%RUN:MO%' OR variable_name LIKE 'RING.OPTICS:%'
            OR variable_name LIKE 'MAG.%:SETPOINT') AS is_state
    FROM signal_catalog
    WHERE system_name = 'CTRL' AND (is_state OR variable_name LIKE 'RING.%' OR variable_name LIKE 'MAG.%:MEASURED')
), states AS (
    SELECT variable_name, ts_ns, scalar_reading AS reading, string_reading
    FROM chosen JOIN typed_samples USING (system_name, variable_name, value_type) JOIN last_run ON ts_ns < end_ns
    WHERE is_state
), elements AS (
    SELECT system_name, variable_name, 'scalar' AS value_type, ts_ns, 0 AS pos, reading AS element FROM signals_scalar
    UNION ALL
    SELECT system_name, variable_name, 'vector', ts_ns,
        generate_subscripts(reading.elements, 1) - 1, unnest(reading.elements)
    FROM signals_vector
), means AS (
    SELECT start_ns + (ts_ns - start_ns) // 5000000000 * 5000000000 + 2500000000 AS ts_ns, variable_name,
        pos::INT AS pos, avg(element) AS reading
    FROM chosen JOIN elements USING (system_name, variable_name, value_type)
    JOIN last_run ON elements.ts_ns >= start_ns AND elements.ts_ns < end_ns
    WHERE NOT is_state AND isfinite(element) GROUP BY ALL
), events AS (
    SELECT ts_ns FROM states JOIN last_run ON ts_ns >= start_ns
), cells AS (
    FROM means
    UNION ALL BY NAME
    SELECT ts_ns, variable_name, 0 AS pos, reading, string_reading
    FROM (FROM (SELECT ts_ns FROM means UNION FROM events), chosen WHERE is_state)
    ASOF JOIN states USING (variable_name, ts_ns)
)
SELECT run_no, ts_ns, variable_name, pos, reading, string_reading, ts_ns IN (FROM events) AS event_flag
FROM cells, last_run
