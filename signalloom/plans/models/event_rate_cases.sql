-- The cases of event_rate_model, those for training included.
SELECT * FROM (
    SELECT ts_ns,
        last_value(charge_a IGNORE NULLS) OVER w AS charge_a,
        last_value(charge_b IGNORE NULLS) OVER w AS charge_b,
        last_value(focus IGNORE NULLS) OVER w AS focus, rate
    FROM machine_samples WINDOW w AS (ORDER BY ts_ns)
)
WHERE charge_a > 0 AND charge_b > 0 AND focus > 0 AND rate > 0 AND EXISTS (
    FROM run_modes WHERE mode_name = 'STABLE' AND ts_ns >= start_ns AND (ts_ns < end_ns OR end_ns IS NULL)
)
