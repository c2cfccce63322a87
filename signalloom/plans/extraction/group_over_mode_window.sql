WITH windows AS (
    SELECT run_no, min(start_ns) FILTER (mode_name = 'RAMP') AS from_ns,
        last(end_ns ORDER BY start_ns) FILTER (mode_name = 'RAMPDOWN') AS to_ns
    FROM run_modes GROUP BY run_no HAVING to_ns > from_ns
)
SELECT run_no, system_name, variable_name, ts_ns, scalar_reading, long_reading, string_reading,
    len(vector_reading)::INT AS vector_size, ts_ns - from_ns AS offset_ns
FROM signal_catalog JOIN typed_samples USING (variable_name, system_name, value_type)
JOIN windows ON ts_ns BETWEEN from_ns AND to_ns
WHERE variable_name IN (
    SELECT variable_name FROM signal_groups JOIN group_members USING (group_id)
    WHERE association = 'selected' AND group_name IN ('Ring overview', 'Beam quality')
)
