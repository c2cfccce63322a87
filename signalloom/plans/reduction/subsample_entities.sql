WITH binned AS (
    SELECT system_name, entity_keys['device'] || ':' || entity_keys['property'] AS variable_name,
        ts_ns // 300000000000 - (ts_ns % 300000000000 < 0)::BIGINT AS ts_id, reading
    FROM entity_records
)
SELECT system_name, variable_name, ts_id, ts_id * 300000000000 + 150000000000 AS ts_ns,
    avg(reading) FILTER (isfinite(reading)) AS reading, count(*) FILTER (isfinite(reading)) AS n_readings
FROM binned GROUP BY ALL
