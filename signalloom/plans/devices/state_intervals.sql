WITH marked AS (
    SELECT *, reading IS DISTINCT FROM lag(reading) OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns) AS opens
    FROM string_samples
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns) AS interval_no FROM marked
)
SELECT system_name, variable_name, min(ts_ns) AS start_ns, lead(min(ts_ns)) OVER w AS end_ns,
    reading, lag(reading) OVER w AS previous_reading, count(*) AS n_instants
FROM numbered GROUP BY system_name, variable_name, interval_no, reading
WINDOW w AS (PARTITION BY system_name, variable_name ORDER BY interval_no)
