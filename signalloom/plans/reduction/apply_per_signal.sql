SELECT *, median(reading) OVER w AS smoothed, reading - smoothed AS residual
FROM scalar_samples
WINDOW w AS (PARTITION BY system_name, variable_name ORDER BY ts_ns ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
