WITH RECURSIVE faults AS (
    SELECT *, row_number() OVER (ORDER BY fault_ns, system_name, device) AS id
    FROM (
        SELECT DISTINCT system_name, left(variable_name, -7) AS device, ts_ns AS fault_ns
        FROM signals_string WHERE variable_name LIKE '%:STATUS' AND reading = 'FAULT'
    )
), listed AS (
    SELECT DISTINCT group_id, regexp_extract(variable_name, '(?s)^(.*):', 1) AS device
    FROM group_members WHERE association = 'selected' AND variable_name LIKE '%:%'
), related AS (
    SELECT a.device, b.device AS other FROM listed a JOIN listed b USING (group_id)
    UNION SELECT device, device FROM faults
), links AS (
    SELECT a.id, b.id AS other_id
    FROM faults a JOIN related USING (device) JOIN faults b ON b.device = related.other
    WHERE abs(a.fault_ns - b.fault_ns) <= 30000000000
), reached AS (
    SELECT * FROM links
    UNION SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
)
SELECT f.system_name, f.device, f.fault_ns,
    o.fault_ns AS origin_ns, o.system_name AS origin_system, o.device AS origin_device, n_faults
FROM faults f
JOIN (SELECT id, min(other_id) AS origin_id, count(*) AS n_faults FROM reached GROUP BY id) USING (id)
JOIN faults o ON o.id = origin_id
