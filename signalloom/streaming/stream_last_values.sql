SELECT system_name, variable_name, ts_ns, reading, logged_at
FROM signals_scalar WHERE isfinite(reading)
QUALIFY row_number() OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns DESC, logged_at) = 1
