WITH means AS (
    SELECT ts_ns // 5000000000 * 5000000000 + 2500000000 AS ts_ns,
        avg(reading) FILTER (variable_name = 'RING.DC:CHARGE_A') AS charge_a,
        avg(reading) FILTER (variable_name = 'RING.DC:CHARGE_B') AS charge_b,
        avg(reading) FILTER (variable_name = 'RING.BEND:AMPS') AS amps,
        avg(reading) FILTER (variable_name = 'RING.DET:RATE') AS rate
    FROM signals_scalar
    WHERE system_name = 'CTRL' AND isfinite(reading)
        AND variable_name IN ('RING.DC:CHARGE_A', 'RING.DC:CHARGE_B', 'RING.BEND:AMPS', 'RING.DET:RATE')
    GROUP BY 1
), states AS (
    SELECT ts_ns, run_no, mode_name, focus, true AS is_event FROM machine_samples
    WHERE run_no IS NOT NULL OR mode_name IS NOT NULL OR focus IS NOT NULL
)
SELECT ts_ns,
    last_value(run_no IGNORE NULLS) OVER w AS run_no,
    last_value(mode_name IGNORE NULLS) OVER w AS mode_name,
    last_value(focus IGNORE NULLS) OVER w AS focus,
    charge_a, charge_b, amps, rate, is_event IS NOT NULL AS event_flag
FROM means FULL JOIN states USING (ts_ns)
WINDOW w AS (ORDER BY ts_ns)
QUALIFY ts_ns >= epoch_ns(TIMESTAMP '2025-03-02') AND ts_ns < epoch_ns(TIMESTAMP '2025-03-29')
