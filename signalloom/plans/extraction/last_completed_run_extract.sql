SELECT r.run_no, ts_ns, make_timestamp(ts_ns // 1000) AS ts_utc, mode_name, charge_a, charge_b
FROM machine_samples
JOIN (SELECT * FROM runs WHERE end_ns IS NOT NULL ORDER BY end_ns DESC, run_no DESC LIMIT 1) r
    ON ts_ns >= start_ns AND ts_ns < end_ns
WHERE mode_name IS NOT NULL OR charge_a IS NOT NULL OR charge_b IS NOT NULL
