SELECT ts_ns, system_name, entity_keys['device'] || ':' || entity_keys['property'] AS variable_name, reading
FROM entity_records
