SELECT ts_ns,
    last_value(run_no IGNORE NULLS) OVER w AS run_no,
    last_value(mode_name IGNORE NULLS) OVER w AS mode_name,
    last_value(focus IGNORE NULLS) OVER w AS focus,
    charge_a, charge_b, amps, rate, event_flag
FROM (SELECT *, run_no IS NOT NULL OR mode_name IS NOT NULL OR focus IS NOT NULL AS event_flag FROM machine_samples)
WHERE event_flag OR coalesce(charge_a, charge_b, amps, rate) IS NOT NULL
WINDOW w AS (ORDER BY ts_ns)
QUALIFY ts_ns BETWEEN epoch_ns(TIMESTAMP '2025-03-02') AND epoch_ns(TIMESTAMP '2025-03-29')
