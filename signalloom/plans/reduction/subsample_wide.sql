SELECT system_name, regexp_extract(variable_name, '(?s)^(.*):', 1) AS device,
    ts_ns // 21600000000000 * 21600000000000 + 10800000000000 AS ts_ns,
    avg(reading) FILTER (variable_name LIKE '%:MEASURED') AS measured,
    avg(reading) FILTER (variable_name LIKE '%:DRIVE') AS drive,
    avg(reading) FILTER (variable_name LIKE '%:TEMP') AS temperature
FROM signals_scalar
WHERE isfinite(reading) AND regexp_matches(variable_name, ':(MEASURED|DRIVE|TEMP)$')
GROUP BY 1, 2, 3
