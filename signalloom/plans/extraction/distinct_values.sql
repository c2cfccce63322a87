SELECT system_name, variable_name, reading, count(DISTINCT ts_ns) AS n_instants,
    min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
FROM signals_string WHERE reading IS NOT NULL GROUP BY ALL
