SELECT run_no, mode_name, system_name, variable_name, count(*) AS n_samples, avg(reading) AS mean_reading,
    stddev_samp(reading) AS std_reading, min(reading) AS min_reading, max(reading) AS max_reading,
    arg_max(reading, ts_ns) AS last_reading
FROM (
    SELECT DISTINCT run_no, mode_name, scalar_samples.*
    FROM scalar_samples JOIN run_modes ON ts_ns >= start_ns AND ts_ns < coalesce(end_ns, 9223372036854775807)
)
GROUP BY ALL
