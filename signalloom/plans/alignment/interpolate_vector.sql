WITH steps AS (
    SELECT *, lead(ts_ns) OVER w AS next_ns, lead(reading) OVER w AS next_reading
    FROM vector_samples WHERE system_name = 'CTRL' AND starts_with(variable_name, 'RING.SLOT:')
    WINDOW w AS (PARTITION BY variable_name ORDER BY ts_ns)
), elements AS (
    SELECT g.variable_name, g.ts_ns, g.ts_ns = s.ts_ns AS is_own, (g.ts_ns - s.ts_ns) / (next_ns - s.ts_ns) AS share,
        (generate_subscripts(reading, 1) - 1)::INT AS pos, unnest(reading) AS low, unnest(next_reading) AS high
    FROM (SELECT * FROM (SELECT DISTINCT system_name, ts_ns FROM steps)
        JOIN (SELECT DISTINCT system_name, variable_name FROM steps) USING (system_name)) g
    ASOF JOIN steps s ON g.variable_name = s.variable_name AND g.ts_ns >= s.ts_ns
)
SELECT variable_name, ts_ns, pos, CASE WHEN is_own THEN low ELSE low + (high - low) * share END AS element_value,
    NOT is_own AS is_interpolated
FROM elements WHERE isfinite(low) AND (is_own OR isfinite(high))
