WITH windows AS (
    SELECT run_no, min(start_ns) FILTER (mode_name = 'RAMP') AS from_ns,
        last(end_ns ORDER BY start_ns) FILTER (mode_name = 'RAMPDOWN') AS to_ns
    FROM run_modes GROUP BY run_no HAVING to_ns > from_ns
)
SELECT run_no, ts_ns, make_timestamp(ts_ns // 1000) AS ts_utc,
    any_value(scalar_reading) FILTER (system_name = 'CTRL' AND variable_name = 'RING.DC:CHARGE_A') AS charge_a,
    any_value(scalar_reading) FILTER (system_name = 'TEST' AND variable_name = 'RING.DC:CHARGE_A') AS test_charge_a,
    any_value(string_reading) FILTER (system_name = 'CTRL' AND variable_name = 'RUN:MODE') AS mode_name,
    count(*)::INT AS n_filled, sum(scalar_reading) AS scalar_sum
FROM signal_catalog JOIN typed_samples USING (variable_name, system_name, value_type)
JOIN windows ON ts_ns BETWEEN from_ns AND to_ns
WHERE variable_name IN (
    SELECT variable_name FROM signal_groups JOIN group_members USING (group_id)
    WHERE association = 'selected' AND group_name IN ('Ring overview', 'Beam quality')
)
GROUP BY run_no, ts_ns
