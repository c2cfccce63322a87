SELECT ts_ns, entity_keys['device'] AS device, entity_keys['property'] AS property,
    entity_keys['channel'] AS channel, reading
FROM entity_records
WHERE system_name = 'CTRL' AND ts_ns BETWEEN 1740873600000417331 AND 1743120000000417331
    AND ((device LIKE 'MAG.%' AND property LIKE 'Read%') OR (device LIKE 'RING.%' AND property LIKE 'Angle%')
        OR (device LIKE '%.S_.%' AND property LIKE 'Set_ing') OR channel LIKE '_')
