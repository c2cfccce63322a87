WITH marked AS (
    SELECT ts_ns, run_no, run_no IS DISTINCT FROM lag(run_no) OVER (ORDER BY ts_ns) AS opens
    FROM machine_samples WHERE run_no IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (ORDER BY ts_ns) AS interval_no FROM marked
)
SELECT run_no, min(ts_ns) AS start_ns, lead(min(ts_ns)) OVER (ORDER BY interval_no) AS end_ns, count(*) AS n_instants
FROM numbered GROUP BY interval_no, run_no
