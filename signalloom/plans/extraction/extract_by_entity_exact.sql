SELECT ts_ns, entity_keys['device'] AS device, entity_keys['property'] AS property, reading
FROM entity_records
WHERE system_name = 'CTRL' AND device = 'RING.STEER' AND property = 'Angle'
    AND ts_ns BETWEEN epoch_ns(TIMESTAMP '2025-03-02') AND epoch_ns(TIMESTAMP '2025-03-28')
