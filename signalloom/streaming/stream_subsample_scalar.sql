SELECT system_name, variable_name, ts_ns // 300000000000 * 300000000000 + 150000000000 AS ts_ns,
    avg(reading) AS reading, count(*) AS n_readings
FROM signals_scalar WHERE isfinite(reading) GROUP BY 1, 2, 3
