SELECT group_id, group_name, run_no, system_name, variable_name, ts_ns,
    scalar_reading, long_reading, string_reading, len(vector_reading)::INT AS vector_size
FROM signal_groups
JOIN (SELECT DISTINCT group_id, variable_name FROM group_members WHERE association = 'selected') USING (group_id)
JOIN signal_catalog USING (variable_name)
JOIN typed_samples USING (variable_name, system_name, value_type)
JOIN runs ON ts_ns BETWEEN start_ns AND end_ns
