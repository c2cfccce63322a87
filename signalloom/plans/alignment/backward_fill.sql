SELECT i.*, coalesce(later.reading, earlier.reading) AS reading,
    CASE
        WHEN later.ts_ns = i.ts_ns THEN 'own'
        WHEN later.ts_ns IS NOT NULL THEN 'next'
        WHEN earlier.ts_ns IS NOT NULL THEN 'previous'
        ELSE 'none'
    END AS origin,
    coalesce(later.ts_ns, earlier.ts_ns) AS source_ns
FROM (SELECT DISTINCT system_name, variable_name, ts_ns FROM signals_long) i
ASOF LEFT JOIN long_samples later
    ON i.system_name = later.system_name AND i.variable_name = later.variable_name AND i.ts_ns <= later.ts_ns
ASOF LEFT JOIN long_samples earlier
    ON i.system_name = earlier.system_name AND i.variable_name = earlier.variable_name AND i.ts_ns >= earlier.ts_ns
