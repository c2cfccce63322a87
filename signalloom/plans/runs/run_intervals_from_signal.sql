WITH changes AS (
    SELECT run_no, ts_ns AS start_ns FROM machine_samples WHERE run_no IS NOT NULL
    QUALIFY run_no IS DISTINCT FROM lag(run_no) OVER (ORDER BY ts_ns)
)
SELECT run_no, start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, (end_ns - start_ns) / 3.6e12 AS duration_h,
    row_number() OVER (ORDER BY start_ns DESC) = 2 AS is_last_completed
FROM changes
