SELECT variable_name, system_name, unit, description,
    row_number() OVER (ORDER BY variable_name, system_name) AS sort_no
FROM signal_catalog
WHERE variable_name LIKE '%:MEASURED' OR variable_name LIKE 'MAG.S_.%' OR variable_name LIKE 'RING.%:CHARGE_%'
    OR variable_name LIKE '%RUN:MO%' OR variable_name LIKE '%:DUTY\_\%' ESCAPE '\'
