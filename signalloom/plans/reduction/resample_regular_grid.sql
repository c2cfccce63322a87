WITH steps AS (
    SELECT *, lead(ts_ns) OVER w AS next_ns, lead(reading) OVER w AS next_reading
    FROM scalar_samples WINDOW w AS (PARTITION BY system_name, variable_name ORDER BY ts_ns)
), grid AS (
    SELECT *,
        unnest(generate_series(epoch_ns(TIMESTAMP '2025-03-01'), epoch_ns(TIMESTAMP '2025-03-29'), 3600000000000)) AS ts_ns
    FROM (SELECT DISTINCT system_name, variable_name FROM scalar_samples)
)
SELECT g.*, reading AS held, g.ts_ns - s.ts_ns AS age_ns,
    CASE WHEN age_ns = 0 THEN reading
        ELSE reading + (next_reading - reading) * (age_ns / (next_ns - s.ts_ns)) END AS interpolated
FROM grid g ASOF JOIN steps s ON g.system_name = s.system_name AND g.variable_name = s.variable_name AND g.ts_ns >= s.ts_ns
WHERE age_ns = 0 OR next_ns IS NOT NULL
