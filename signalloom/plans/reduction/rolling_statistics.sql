SELECT system_name, variable_name, ts_ns, count(*) OVER w AS n_samples, avg(reading) OVER w AS mean_reading,
    min(reading) OVER w AS min_reading, max(reading) OVER w AS max_reading
FROM scalar_samples
WINDOW w AS (PARTITION BY system_name, variable_name ORDER BY ts_ns RANGE BETWEEN 299999999999 PRECEDING AND CURRENT ROW)
