WITH inspected AS (
    SELECT 'scalar' AS value_type, * EXCLUDE (reading), reading IS NULL AS is_missing, NOT isfinite(reading) AS is_broken
    FROM signals_scalar
    UNION ALL SELECT 'long', * EXCLUDE (reading), reading IS NULL, false FROM signals_long
    UNION ALL SELECT 'string', * EXCLUDE (reading), reading IS NULL, false FROM signals_string
    UNION ALL SELECT 'vector', * EXCLUDE (reading), coalesce(len(reading.elements), 0) = 0,
        len([element FOR element IN reading.elements IF isfinite(element)]) < len(reading.elements)
    FROM signals_vector
), flawed AS (
    SELECT inspected.*,
        CASE
            WHEN c.variable_name IS NULL THEN 'uncatalogued' WHEN is_missing THEN 'missing' WHEN is_broken THEN 'not_finite'
        END AS flaw
    FROM inspected LEFT JOIN signal_catalog c USING (system_name, variable_name, value_type)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY value_type, system_name, variable_name, ts_ns, flaw ORDER BY logged_at) AS rank
    FROM flawed
)
SELECT value_type, system_name, coalesce(flaw, CASE WHEN rank = 1 THEN 'accepted' ELSE 'repeat' END) AS verdict,
    count(*) AS n_rows, count(DISTINCT variable_name) AS n_signals
FROM ranked GROUP BY ALL
