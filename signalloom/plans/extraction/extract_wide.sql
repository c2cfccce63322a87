WITH homes AS (
    SELECT variable_name, min(system_name) AS system_name FROM signal_catalog GROUP BY ALL
)
SELECT ts_ns, make_timestamp(ts_ns // 1000) AS ts_utc,
    any_value(scalar_reading) FILTER (variable_name = 'RING.DC:CHARGE_A') AS charge_a,
    any_value(scalar_reading) FILTER (variable_name = 'RING.DC:CHARGE_B') AS charge_b,
    any_value(scalar_reading) FILTER (variable_name = 'RING.DC:CHARGE_C') AS charge_c,
    any_value(scalar_reading) FILTER (variable_name = 'RING.BEND:AMPS') AS amps,
    any_value(scalar_reading) FILTER (variable_name = 'INJ.LINE:SHOT') AS shot,
    any_value(long_reading) AS run_no,
    any_value(string_reading) AS mode_name,
    list_sum([charge FOR charge IN any_value(vector_reading) IF isfinite(charge)]) AS charges_sum
FROM typed_samples JOIN homes USING (variable_name, system_name)
WHERE ts_ns BETWEEN epoch_ns(TIMESTAMP '2025-03-01') AND epoch_ns(TIMESTAMP '2025-03-29')
    AND value_type || ' ' || variable_name IN (
        'scalar RING.DC:CHARGE_A', 'scalar RING.DC:CHARGE_B', 'scalar RING.DC:CHARGE_C', 'scalar RING.BEND:AMPS',
        'scalar INJ.LINE:SHOT', 'long RUN:NUMBER', 'string RUN:MODE', 'vector RING.SLOT:CHARGES')
GROUP BY ts_ns
