WITH logged AS (
    SELECT system_name, variable_name, count(*) AS n, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
    FROM (
        SELECT system_name, variable_name, ts_ns FROM signals_scalar
        UNION ALL SELECT system_name, variable_name, ts_ns FROM signals_long
        UNION ALL SELECT system_name, variable_name, ts_ns FROM signals_string
        UNION ALL SELECT system_name, variable_name, ts_ns FROM signals_vector
    ) GROUP BY ALL
)
SELECT system_name, variable_name,
    CASE WHEN n IS NULL THEN 'silent' WHEN value_type IS NULL THEN 'undeclared' ELSE 'logged' END AS status,
    coalesce(n, 0) AS n_rows, first_ns, last_ns
FROM logged FULL JOIN signal_catalog USING (system_name, variable_name)
