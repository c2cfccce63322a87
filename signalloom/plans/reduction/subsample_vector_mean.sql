WITH elements AS (
    SELECT system_name, variable_name, (ts_ns - 1740787200000417331) // 300000000000 AS ts_id,
        (generate_subscripts(reading.elements, 1) - 1)::INT AS pos, unnest(reading.elements) AS element
    FROM signals_vector WHERE ts_ns BETWEEN 1740787200000417331 AND epoch_ns(TIMESTAMP '2025-03-29')
)
SELECT system_name, variable_name, ts_id, 1740787200000417331 + ts_id * 300000000000 + 150000000000 AS ts_ns, pos,
    avg(element) FILTER (isfinite(element)) AS mean_element, count(*) FILTER (isfinite(element)) AS n_elements
FROM elements GROUP BY ALL
