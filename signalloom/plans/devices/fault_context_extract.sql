WITH faults AS (
    SELECT system_name, device, ts_ns AS fault_ns FROM device_samples WHERE status IS NOT NULL
    QUALIFY status = 'FAULT' AND lag(status) OVER (PARTITION BY system_name, device ORDER BY ts_ns) IS DISTINCT FROM 'FAULT'
), readings AS (
    SELECT *, regexp_extract(variable_name, '(?s)^(.*):', 1) AS device FROM scalar_samples WHERE variable_name LIKE '%:%'
)
SELECT system_name, device, fault_ns, variable_name, ts_ns - fault_ns AS offset_ns, reading
FROM faults JOIN readings USING (system_name, device)
WHERE abs(offset_ns) <= 60000000000
