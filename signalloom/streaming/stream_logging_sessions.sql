WITH marked AS (
    SELECT *, ts_ns - lag(ts_ns) OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns) > 600000000000 AS opens
    FROM signals_scalar
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns) AS session_no FROM marked
)
SELECT system_name, variable_name, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns, count(*) AS n_rows,
    count(*) - count(*) FILTER (isfinite(reading)) AS n_missing
FROM numbered GROUP BY system_name, variable_name, session_no
