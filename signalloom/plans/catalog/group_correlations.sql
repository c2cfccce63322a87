WITH hourly AS (
    SELECT system_name, variable_name, ts_ns // 3600000000000 AS hour,
        CASE WHEN min(reading) = max(reading) THEN min(reading) ELSE avg(reading) END AS mean
    FROM signals_scalar WHERE isfinite(reading) GROUP BY ALL
), listed AS (
    SELECT * FROM hourly
    JOIN (SELECT DISTINCT group_id, variable_name FROM group_members WHERE association = 'selected') USING (variable_name)
)
SELECT group_id, a.system_name AS system_a, a.variable_name AS variable_a,
    b.system_name AS system_b, b.variable_name AS variable_b, count(*) AS n_hours,
    CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS correlation
FROM listed a JOIN listed b USING (group_id, hour)
WHERE (a.system_name, a.variable_name) < (b.system_name, b.variable_name)
GROUP BY ALL HAVING count(*) >= 5
