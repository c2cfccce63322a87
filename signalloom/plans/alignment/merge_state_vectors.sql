WITH elements AS (
    SELECT variable_name, ts_ns // 5000000000 * 5000000000 + 2500000000 AS ts_ns,
        generate_subscripts(reading.elements, 1) AS pos, unnest(reading.elements) AS element
    FROM signals_vector
    WHERE system_name = 'CTRL' AND variable_name IN ('RING.SLOT:CHARGES', 'RING.SLOT:WIDTH_X', 'RING.SLOT:WIDTH_Y')
), element_means AS (
    SELECT variable_name, ts_ns, pos, avg(element) FILTER (isfinite(element)) AS mean FROM elements
    GROUP BY variable_name, ts_ns, pos QUALIFY count(mean) OVER (PARTITION BY variable_name, ts_ns) > 0
), means AS (
    SELECT ts_ns,
        list(mean ORDER BY pos) FILTER (variable_name = 'RING.SLOT:CHARGES') AS charges,
        list(mean ORDER BY pos) FILTER (variable_name = 'RING.SLOT:WIDTH_X') AS width_x,
        list(mean ORDER BY pos) FILTER (variable_name = 'RING.SLOT:WIDTH_Y') AS width_y
    FROM element_means GROUP BY ts_ns
), states AS (
    SELECT ts_ns, run_no, mode_name, focus, true AS is_event FROM machine_samples
    WHERE run_no IS NOT NULL OR mode_name IS NOT NULL OR focus IS NOT NULL
)
SELECT ts_ns,
    last_value(run_no IGNORE NULLS) OVER w AS run_no,
    last_value(mode_name IGNORE NULLS) OVER w AS mode_name,
    last_value(focus IGNORE NULLS) OVER w AS focus,
    charges, width_x, width_y, is_event IS NOT NULL AS event_flag
FROM means FULL JOIN states USING (ts_ns)
WINDOW w AS (ORDER BY ts_ns)
