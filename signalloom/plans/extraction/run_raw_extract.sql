SELECT run_no, system_name, variable_name, ts_ns, ts_ns - start_ns AS offset_ns, reading, unit
FROM signals_scalar JOIN signal_catalog USING (system_name, variable_name)
JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
