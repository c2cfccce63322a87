SELECT s.*, r.run_no, m.mode_name, f.focus
FROM scalar_samples s
ASOF LEFT JOIN (SELECT ts_ns, run_no FROM machine_samples WHERE run_no IS NOT NULL) r ON s.ts_ns >= r.ts_ns
ASOF LEFT JOIN (SELECT ts_ns, mode_name FROM machine_samples WHERE mode_name IS NOT NULL) m ON s.ts_ns >= m.ts_ns
ASOF LEFT JOIN (SELECT ts_ns, focus FROM machine_samples WHERE focus IS NOT NULL) f ON s.ts_ns >= f.ts_ns
