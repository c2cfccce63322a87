SELECT ts_ns,
    last_value(charge_a IGNORE NULLS) OVER w AS charge_a,
    last_value(charge_b IGNORE NULLS) OVER w AS charge_b,
    last_value(amps IGNORE NULLS) OVER w AS amps,
    last_value(shot IGNORE NULLS) OVER w AS shot,
    last_value(cycle_name IGNORE NULLS) OVER w AS cycle_name
FROM machine_samples
WHERE coalesce(charge_a, charge_b, amps, shot) IS NOT NULL OR cycle_name IS NOT NULL
WINDOW w AS (ORDER BY ts_ns)
