SELECT a.ts_ns AS a_ns, b.ts_ns AS b_ns, a.charge_a, b.charge_b, a.charge_a / nullif(b.charge_b, 0) AS ratio
FROM machine_samples a JOIN machine_samples b ON b.ts_ns BETWEEN a.ts_ns - 1000000 AND a.ts_ns + 1000000
WHERE a.charge_a IS NOT NULL AND b.charge_b IS NOT NULL
