SELECT run_no, start_ns, system_name, variable_name, arg_max(reading, ts_ns) AS reading,
    min(start_ns - ts_ns) AS age_ns
FROM run_modes JOIN scalar_samples ON ts_ns <= start_ns
WHERE mode_name = 'STABLE' GROUP BY ALL
