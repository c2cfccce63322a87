SELECT run_no, start_ns, variable_name, count(*) AS n_points,
    regr_intercept(ln(reading), (ts_ns - start_ns) / 3.6e12) AS log_intercept,
    regr_slope(ln(reading), (ts_ns - start_ns) / 3.6e12) AS slope_per_h,
    CASE WHEN slope_per_h < -1e-9 THEN -1 / slope_per_h END AS lifetime_h
FROM scalar_samples JOIN run_modes ON ts_ns >= start_ns AND ts_ns < coalesce(end_ns, 9223372036854775807)
WHERE mode_name = 'STABLE' AND system_name = 'CTRL' AND variable_name IN ('RING.DC:CHARGE_A', 'RING.DC:CHARGE_B')
    AND reading > 0
GROUP BY run_no, start_ns, variable_name HAVING count(*) >= 5
