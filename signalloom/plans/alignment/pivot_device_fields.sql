SELECT system_name, device, ts_ns, drive, measured, setpoint, temperature
FROM device_samples WHERE coalesce(drive, measured, setpoint, temperature) IS NOT NULL
