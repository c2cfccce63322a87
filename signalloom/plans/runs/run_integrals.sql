WITH steps AS (
    SELECT run_no, system_name, variable_name, ts_ns,
        (reading + lag(reading) OVER w) / 2 * ((ts_ns - lag(ts_ns) OVER w) / 1e9) AS area
    FROM scalar_samples JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
    WINDOW w AS (PARTITION BY run_no, system_name, variable_name ORDER BY ts_ns)
)
SELECT run_no, system_name, variable_name, count(*) AS n_samples, max(ts_ns) - min(ts_ns) AS span_ns,
    sum(area) AS integral,
    sum(sum(area)) OVER (PARTITION BY system_name, variable_name ORDER BY run_no) AS running_integral
FROM steps GROUP BY run_no, system_name, variable_name HAVING count(*) >= 2
