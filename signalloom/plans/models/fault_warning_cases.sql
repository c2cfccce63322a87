-- The cases of fault_early_warning, those for training included, with the excess temperature as a baseline score.
SELECT system_name, device, ts_ns, coalesce(excess, 0) AS baseline, EXISTS (
    FROM signals_string s
    WHERE s.system_name = t.system_name AND s.variable_name = t.device || ':STATUS' AND s.reading = 'FAULT'
        AND s.ts_ns >= t.ts_ns AND s.ts_ns < t.next_ns
) AS faulted
FROM (
    SELECT system_name, device, ts_ns, lead(ts_ns) OVER w AS next_ns,
        temperature - avg(temperature) OVER (w ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS excess
    FROM device_samples WHERE temperature IS NOT NULL WINDOW w AS (PARTITION BY system_name, device ORDER BY ts_ns)
) t
WHERE next_ns IS NOT NULL
