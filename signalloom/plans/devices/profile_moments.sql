WITH points AS (
    SELECT *, sum(weight * place) OVER scan / sum(weight) OVER scan AS centre
    FROM (SELECT system_name, device, ts_ns, unnest(profile) AS weight, unnest(positions) AS place FROM device_samples)
    WHERE isfinite(weight) AND isfinite(place) AND weight > 0
    WINDOW scan AS (PARTITION BY system_name, device, ts_ns)
)
SELECT system_name, device, ts_ns, count(*)::INT AS n_points, sum(weight) AS area, centre,
    sqrt(sum(weight * (place - centre) ** 2) / sum(weight)) AS width
FROM points GROUP BY ALL HAVING count(*) >= 3
