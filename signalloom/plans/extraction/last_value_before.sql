WITH signals AS (
    SELECT 'scalar' AS value_type, system_name, variable_name FROM signals_scalar
    UNION SELECT 'long', system_name, variable_name FROM signals_long
    UNION SELECT 'string', system_name, variable_name FROM signals_string
    UNION SELECT 'vector', system_name, variable_name FROM signals_vector
), latest AS (
    SELECT * FROM typed_samples WHERE ts_ns <= 1742515200000417331
    QUALIFY ts_ns = max(ts_ns) OVER (PARTITION BY value_type, system_name, variable_name)
)
SELECT value_type, system_name, variable_name, ts_ns AS last_ns, scalar_reading, long_reading, string_reading,
    len(vector_reading)::INT AS vector_size
FROM signals LEFT JOIN latest USING (value_type, system_name, variable_name)
