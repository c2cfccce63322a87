SELECT width_s, system_name, variable_name, ts_ns - ts_ns % (width_s * 1000000000::BIGINT) AS bin_start_ns,
    count(*) AS n_samples, avg(reading) AS mean_reading, min(reading) AS min_reading, max(reading) AS max_reading,
    arg_min(reading, ts_ns) AS first_reading, arg_max(reading, ts_ns) AS last_reading
FROM (SELECT *, unnest([5, 300, 3600]) AS width_s FROM scalar_samples)
GROUP BY ALL
