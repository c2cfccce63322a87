SELECT ts_ns, system_name, variable_name, reading
FROM signals_scalar
WHERE system_name = 'CTRL' AND ts_ns BETWEEN 1740873600000417331 AND 1743120000000417331
    AND (variable_name LIKE 'RING.%:CHARGE_%' OR variable_name LIKE '%:MEASURED'
        OR variable_name LIKE 'MAG.S_.%' OR variable_name LIKE '%BEND:AMPS')
