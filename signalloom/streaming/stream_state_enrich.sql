SELECT m.system_name, m.device, m.ts_ns, m.measured, s.status, s.ts_ns AS status_ns
FROM (SELECT * FROM device_samples WHERE measured IS NOT NULL) m
ASOF LEFT JOIN (SELECT * FROM device_samples WHERE status IS NOT NULL) s
    ON m.system_name = s.system_name AND m.device = s.device AND m.ts_ns >= s.ts_ns
