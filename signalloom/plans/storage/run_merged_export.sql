WITH means AS (
    SELECT run_no, end_ns, start_ns + (ts_ns - start_ns) // 5000000000 * 5000000000 + 2500000000 AS ts_ns,
        avg(reading) FILTER (variable_name = 'RING.DC:CHARGE_A') AS charge_a,
        avg(reading) FILTER (variable_name = 'RING.DC:CHARGE_B') AS charge_b,
        avg(reading) FILTER (variable_name = 'RING.BEND:AMPS') AS amps,
        avg(reading) FILTER (variable_name = 'RING.DET:RATE') AS rate
    FROM signals_scalar JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
    WHERE system_name = 'CTRL' AND isfinite(reading)
        AND variable_name IN ('RING.DC:CHARGE_A', 'RING.DC:CHARGE_B', 'RING.BEND:AMPS', 'RING.DET:RATE')
    GROUP BY 1, 2, 3
), states AS (
    SELECT ts_ns, last_value(mode_name IGNORE NULLS) OVER w AS mode_name, last_value(focus IGNORE NULLS) OVER w AS focus
    FROM machine_samples WHERE mode_name IS NOT NULL OR focus IS NOT NULL
    WINDOW w AS (ORDER BY ts_ns)
), changes AS (
    SELECT run_no, end_ns, ts_ns, true AS is_event FROM states JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
), merged AS (
    SELECT *, least(ts_ns, end_ns - 1) AS state_ns FROM means FULL JOIN changes USING (run_no, end_ns, ts_ns)
)
SELECT run_no, merged.ts_ns, mode_name, focus, charge_a, charge_b, amps, rate, is_event IS NOT NULL AS event_flag
FROM merged ASOF LEFT JOIN states ON state_ns >= states.ts_ns
