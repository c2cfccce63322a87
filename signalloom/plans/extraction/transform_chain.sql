SELECT system_name, variable_name, ts_ns, arg_min(converted, logged_at) AS reading
FROM (
    SELECT *, CASE WHEN variable_name LIKE '%:TEMP' THEN reading + 273.15 ELSE reading END AS converted
    FROM signals_scalar WHERE isfinite(reading)
)
WHERE converted > 100 GROUP BY ALL
