-- For a store that starts empty.
WITH frames AS (
    SELECT ts_ns, last_value(mode_name IGNORE NULLS) OVER (ORDER BY ts_ns) AS mode_in_force
    FROM machine_samples WHERE mode_name IS NOT NULL OR coalesce(charge_a, charge_b) IS NOT NULL
), sizes AS (
    SELECT run_no, count(*) AS n_rows, count(DISTINCT [mode_in_force]) AS n_modes
    FROM frames JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns GROUP BY run_no
), recorded AS (
    SELECT run_no, count(*) AS n_stays FROM run_modes GROUP BY run_no
)
SELECT run_no,
    CASE
        WHEN end_ns IS NULL THEN 'open'
        WHEN coalesce(n_stays, 0) < 2 THEN 'few_modes'
        WHEN n_rows IS NULL THEN 'empty'
        ELSE 'written'
    END AS status,
    CASE WHEN status = 'written' THEN n_rows ELSE 0 END AS stored_rows,
    CASE WHEN status = 'written' THEN n_modes ELSE 0 END AS stored_modes
FROM runs LEFT JOIN sizes USING (run_no) LEFT JOIN recorded USING (run_no)
