-- Everything but creation_ns, the time of writing.
WITH carried AS (
    SELECT ts_ns, last_value(mode_name IGNORE NULLS) OVER (ORDER BY ts_ns) AS mode_in_force, charge_a, charge_b, rate,
        mode_name IS NOT NULL AS event_flag
    FROM machine_samples
), in_runs AS (
    SELECT *, event_flag OR charge_a IS NOT NULL AS stored_first,
        bool_or(stored_first) OVER (PARTITION BY run_no)
            AND run_no IN (SELECT run_no FROM run_modes WHERE mode_name = 'STABLE') AS widened
    FROM carried JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
    WHERE run_no IN (SELECT run_no FROM run_modes GROUP BY run_no HAVING count(*) > 1)
)
SELECT run_no, ts_ns, mode_in_force AS mode_name, charge_a,
    CASE WHEN widened THEN charge_b END AS charge_b, CASE WHEN widened THEN rate END AS rate, event_flag
FROM in_runs WHERE stored_first OR (widened AND coalesce(charge_b, rate) IS NOT NULL)
