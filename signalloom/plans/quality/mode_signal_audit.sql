WITH stamped AS (
    SELECT s.ts_ns, r.run_no AS logged_run, m.mode_name AS logged_mode
    FROM signals_scalar s
    ASOF LEFT JOIN (SELECT ts_ns, run_no FROM machine_samples WHERE run_no IS NOT NULL) r ON s.ts_ns >= r.ts_ns
    ASOF LEFT JOIN (SELECT ts_ns, mode_name FROM machine_samples WHERE mode_name IS NOT NULL) m ON s.ts_ns >= m.ts_ns
)
SELECT run_no, start_ns, mode_name, count(ts_ns) AS n_rows,
    count(ts_ns) FILTER (logged_run IS DISTINCT FROM run_no) AS n_other_run,
    count(ts_ns) FILTER (logged_mode IS DISTINCT FROM mode_name) AS n_other_mode
FROM run_modes LEFT JOIN stamped ON ts_ns >= start_ns AND ts_ns < coalesce(end_ns, 9223372036854775807)
GROUP BY ALL
