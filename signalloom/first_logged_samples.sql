-- Per signal and instant, the usable reading that was logged first.
WITH scalar_samples AS (
    SELECT system_name, variable_name, ts_ns, arg_min(reading, logged_at) AS reading
    FROM signals_scalar WHERE isfinite(reading) GROUP BY ALL
), long_samples AS (
    SELECT system_name, variable_name, ts_ns, arg_min(reading, logged_at) AS reading
    FROM signals_long WHERE reading IS NOT NULL GROUP BY ALL
), string_samples AS (
    SELECT system_name, variable_name, ts_ns, arg_min(reading, logged_at) AS reading
    FROM signals_string WHERE reading IS NOT NULL GROUP BY ALL
), vector_samples AS (
    SELECT system_name, variable_name, ts_ns, arg_min(reading.elements, logged_at) AS reading
    FROM signals_vector WHERE len(reading.elements) > 0 GROUP BY ALL
), typed_samples AS (
    SELECT 'scalar' AS value_type, * RENAME (reading AS scalar_reading) FROM scalar_samples
    UNION ALL BY NAME SELECT 'long' AS value_type, * RENAME (reading AS long_reading) FROM long_samples
    UNION ALL BY NAME SELECT 'string' AS value_type, * RENAME (reading AS string_reading) FROM string_samples
    UNION ALL BY NAME SELECT 'vector' AS value_type, * RENAME (reading AS vector_reading) FROM vector_samples
), machine_samples AS (
    SELECT ts_ns,
        any_value(long_reading) FILTER (signal = 'CTRL RUN:NUMBER') AS run_no,
        any_value(string_reading) FILTER (signal = 'CTRL RUN:MODE') AS mode_name,
        any_value(scalar_reading) FILTER (signal = 'CTRL RING.OPTICS:FOCUS') AS focus,
        any_value(scalar_reading) FILTER (signal = 'CTRL RING.DC:CHARGE_A') AS charge_a,
        any_value(scalar_reading) FILTER (signal = 'CTRL RING.DC:CHARGE_B') AS charge_b,
        any_value(scalar_reading) FILTER (signal = 'CTRL RING.BEND:AMPS') AS amps,
        any_value(scalar_reading) FILTER (signal = 'CTRL RING.DET:RATE') AS rate,
        any_value(vector_reading) FILTER (signal = 'CTRL RING.SLOT:CHARGES') AS charges,
        any_value(scalar_reading) FILTER (signal = 'INJ INJ.LINE:SHOT') AS shot,
        any_value(string_reading) FILTER (signal = 'INJ INJ.TIMING:CYCLE_NAME') AS cycle_name,
        any_value(long_reading) FILTER (signal = 'INJ INJ.TIMING:CYCLE_NO') AS cycle_no
    FROM (SELECT *, system_name || ' ' || variable_name AS signal FROM typed_samples)
    GROUP BY ts_ns
), device_samples AS (
    SELECT system_name, regexp_extract(variable_name, '(?s)^(.*):', 1) AS device, ts_ns,
        any_value(string_reading) FILTER (variable_name LIKE '%:STATUS') AS status,
        any_value(scalar_reading) FILTER (variable_name LIKE '%:SETPOINT') AS setpoint,
        any_value(scalar_reading) FILTER (variable_name LIKE '%:MEASURED') AS measured,
        any_value(scalar_reading) FILTER (variable_name LIKE '%:DRIVE') AS drive,
        any_value(scalar_reading) FILTER (variable_name LIKE '%:TEMP') AS temperature,
        any_value(vector_reading) FILTER (variable_name LIKE '%:PROFILE') AS profile,
        any_value(vector_reading) FILTER (variable_name LIKE '%:POSITIONS') AS positions
    FROM typed_samples GROUP BY ALL
)
