WITH binned AS (
    SELECT system_name, variable_name, (ts_ns - 1740787200000417331) // 300000000000 AS ts_id, reading
    FROM (SELECT * FROM signals_scalar UNION ALL SELECT * REPLACE (reading::DOUBLE AS reading) FROM signals_long)
    WHERE ts_ns BETWEEN 1740787200000417331 AND epoch_ns(TIMESTAMP '2025-03-29')
)
SELECT system_name, variable_name, ts_id, 1740787200000417331 + ts_id * 300000000000 + 150000000000 AS ts_ns,
    avg(reading) FILTER (isfinite(reading)) AS reading, count(*) FILTER (isfinite(reading)) AS n_readings
FROM binned GROUP BY ALL
