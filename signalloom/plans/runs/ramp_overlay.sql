WITH levels AS (
    SELECT run_no, start_ns, system_name, variable_name, (ts_ns - start_ns) // 60000000000 AS minute_no,
        avg(reading) AS level
    FROM scalar_samples JOIN run_modes ON ts_ns >= start_ns AND ts_ns < end_ns
    WHERE mode_name = 'RAMP' GROUP BY ALL
)
SELECT system_name, variable_name, minute_no, count(*) AS n_ramps,
    avg(level) AS mean_level, min(level) AS min_level, max(level) AS max_level
FROM levels GROUP BY ALL
