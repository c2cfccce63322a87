SELECT system_name, device, ts_ns,
    last_value(status IGNORE NULLS) OVER w AS status, last_value(setpoint IGNORE NULLS) OVER w AS setpoint,
    measured, drive, event_flag
FROM (SELECT *, status IS NOT NULL OR setpoint IS NOT NULL AS event_flag FROM device_samples)
WHERE event_flag OR measured IS NOT NULL OR drive IS NOT NULL
WINDOW w AS (PARTITION BY system_name, device ORDER BY ts_ns)
