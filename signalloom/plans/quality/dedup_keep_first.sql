SELECT system_name, variable_name, ts_ns, reading, logged_at, count(*) OVER instant - 1 AS n_dropped
FROM signals_scalar
WINDOW instant AS (PARTITION BY system_name, variable_name, ts_ns)
QUALIFY row_number() OVER (instant ORDER BY logged_at) = 1
