WITH steps AS (
    SELECT *, lag(reading) OVER (PARTITION BY system_name, variable_name ORDER BY ts_ns) AS earlier
    FROM long_samples WHERE variable_name LIKE '%:PULSES'
)
SELECT run_no, system_name, variable_name, count(*) AS n_steps, count(*) FILTER (reading < earlier) AS n_resets,
    sum(CASE WHEN reading < earlier THEN reading ELSE reading - earlier END)::BIGINT AS gain
FROM steps JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
WHERE earlier IS NOT NULL GROUP BY ALL
