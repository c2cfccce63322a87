-- Everything but creation_ns, the time of writing.
WITH merged AS (
    SELECT ts_ns, last_value(mode_name IGNORE NULLS) OVER w AS mode_name, last_value(focus IGNORE NULLS) OVER w AS focus,
        charge_a, charge_b, amps, rate, list_sum([charge FOR charge IN charges IF isfinite(charge)]) AS charges_sum,
        event_flag
    FROM (SELECT *, mode_name IS NOT NULL OR focus IS NOT NULL AS event_flag FROM machine_samples)
    WHERE event_flag OR coalesce(charge_a, charge_b, amps, rate) IS NOT NULL OR charges IS NOT NULL
    WINDOW w AS (ORDER BY ts_ns)
)
SELECT run_no, merged.*
FROM merged JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
WHERE run_no IN (SELECT run_no FROM run_modes GROUP BY run_no HAVING count(*) > 1)
