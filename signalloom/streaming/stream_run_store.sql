WITH filed AS (
    SELECT *
    FROM (SELECT DISTINCT system_name, variable_name, ts_ns, logged_at FROM signals_scalar)
    JOIN run_modes ON ts_ns >= start_ns AND ts_ns < coalesce(end_ns, 9223372036854775807)
    QUALIFY row_number() OVER (
        PARTITION BY system_name, variable_name, ts_ns, logged_at ORDER BY start_ns DESC, run_no DESC
    ) = 1
)
SELECT run_no, mode_name, system_name, variable_name, count(*) AS n_rows, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
FROM filed GROUP BY ALL
