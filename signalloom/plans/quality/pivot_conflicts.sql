SELECT 'scalar' AS value_type, system_name, variable_name, ts_ns,
    count(*) AS n_rows, count(DISTINCT logged_at) AS n_writes, count(DISTINCT reading) AS n_readings
FROM signals_scalar GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'long', system_name, variable_name, ts_ns, count(*), count(DISTINCT logged_at), count(DISTINCT reading)
FROM signals_long GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'string', system_name, variable_name, ts_ns, count(*), count(DISTINCT logged_at), count(DISTINCT reading)
FROM signals_string GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'vector', system_name, variable_name, ts_ns, count(*), count(DISTINCT logged_at), count(DISTINCT reading)
FROM signals_vector GROUP BY ALL HAVING count(*) > 1
