WITH modes AS (
    SELECT ts_ns, mode_name FROM machine_samples WHERE mode_name IS NOT NULL
), points AS (
    SELECT run_no, variable_name, ts_ns, (ts_ns - start_ns) / 3.6e12 AS hours,
        (generate_subscripts(reading, 1) - 1)::INT AS pos, unnest(reading) AS width
    FROM vector_samples ASOF JOIN modes USING (ts_ns) JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
    WHERE system_name = 'CTRL' AND variable_name IN ('RING.SLOT:WIDTH_X', 'RING.SLOT:WIDTH_Y') AND mode_name = 'STABLE'
        AND run_no IN (SELECT run_no FROM run_modes GROUP BY run_no HAVING count(*) >= 2)
), lines AS (
    SELECT run_no, variable_name, pos, count(*) AS n_points, max(ts_ns) - min(ts_ns) AS span_ns,
        avg(width) AS mean_width, regr_slope(width, hours) AS growth_per_h
    FROM points WHERE isfinite(width) AND width > 0 GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, growth_per_h - median(growth_per_h) OVER (PARTITION BY run_no, variable_name) AS excess_per_h FROM lines
