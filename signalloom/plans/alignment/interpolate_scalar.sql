WITH steps AS (
    SELECT *, lead(ts_ns) OVER w AS next_ns, lead(reading) OVER w AS next_reading
    FROM scalar_samples
    WHERE system_name = 'CTRL'
        AND variable_name IN ('RING.DC:CHARGE_A', 'RING.DC:CHARGE_B', 'RING.BEND:AMPS', 'RING.DET:RATE')
    WINDOW w AS (PARTITION BY variable_name ORDER BY ts_ns)
), filled AS (
    SELECT g.ts_ns, g.variable_name,
        CASE WHEN g.ts_ns = s.ts_ns THEN reading
            ELSE reading + (next_reading - reading) * ((g.ts_ns - s.ts_ns) / (next_ns - s.ts_ns)) END AS value
    FROM (SELECT * FROM (SELECT DISTINCT system_name, ts_ns FROM steps)
        JOIN (SELECT DISTINCT system_name, variable_name FROM steps) USING (system_name)) g
    ASOF JOIN steps s ON g.variable_name = s.variable_name AND g.ts_ns >= s.ts_ns
)
SELECT ts_ns,
    any_value(value) FILTER (variable_name = 'RING.DC:CHARGE_A') AS charge_a,
    any_value(value) FILTER (variable_name = 'RING.DC:CHARGE_B') AS charge_b,
    any_value(value) FILTER (variable_name = 'RING.BEND:AMPS') AS amps,
    any_value(value) FILTER (variable_name = 'RING.DET:RATE') AS rate
FROM filled GROUP BY ts_ns
