-- The true counts that approx_frame_sizes estimates.
SELECT run_no, system_name, count(*) AS n_rows,
    count(DISTINCT ts_ns) AS n_instants, count(DISTINCT variable_name) AS n_signals
FROM (
    SELECT system_name, variable_name, ts_ns FROM signals_scalar
    UNION ALL SELECT system_name, variable_name, ts_ns FROM signals_long
    UNION ALL SELECT system_name, variable_name, ts_ns FROM signals_string
    UNION ALL SELECT system_name, variable_name, ts_ns FROM signals_vector
)
JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
GROUP BY ALL
