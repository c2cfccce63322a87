SELECT DISTINCT group_id, group_name, 'member' AS kind, variable_name AS entry_name, NULL::VARCHAR AS entry_value
FROM signal_groups JOIN group_members USING (group_id)
WHERE association = 'selected'
UNION ALL
SELECT group_id, group_name, 'setting', unnest(map_keys(group_props)), unnest(map_values(group_props))
FROM signal_groups
