WITH elements AS (
    SELECT ts_ns, (generate_subscripts(charges, 1) - 1)::INT AS pos, unnest(charges) AS charge FROM machine_samples
)
SELECT run_no, start_ns, pos, count(*) AS n_elements,
    arg_min(charge, ts_ns) AS first_charge, arg_max(charge, ts_ns) AS last_charge, max(ts_ns) - min(ts_ns) AS span_ns,
    CASE WHEN first_charge > 0 THEN last_charge / first_charge END AS survival
FROM elements JOIN run_modes ON ts_ns >= start_ns AND ts_ns < end_ns
WHERE mode_name = 'STABLE' AND isfinite(charge)
GROUP BY run_no, start_ns, pos HAVING count(*) >= 2
