WITH chosen AS (
    SELECT system_name, variable_name, (ts_ns - 1740787200000417331) // 300000000000 AS ts_id,
        min(ts_ns) AS source_ns, arg_min(reading, ts_ns) AS vector
    FROM vector_samples WHERE ts_ns BETWEEN 1740787200000417331 AND epoch_ns(TIMESTAMP '2025-03-29') GROUP BY ALL
)
SELECT system_name, variable_name, ts_id, 1740787200000417331 + ts_id * 300000000000 + 150000000000 AS ts_ns, source_ns,
    (generate_subscripts(vector, 1) - 1)::INT AS pos, unnest(vector) AS element_value
FROM chosen
