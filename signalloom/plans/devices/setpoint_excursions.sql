WITH rated AS (
    SELECT system_name, device, ts_ns, abs(m.measured - s.setpoint) AS error,
        coalesce(error > 0.05::DOUBLE * abs(s.setpoint), false) AS is_off
    FROM (SELECT * FROM device_samples WHERE measured IS NOT NULL) m
    ASOF LEFT JOIN (SELECT * FROM device_samples WHERE setpoint IS NOT NULL) s USING (system_name, device, ts_ns)
), numbered AS (
    SELECT *, sum((NOT is_off)::INT) OVER w AS episode, lead(ts_ns) OVER w AS next_ns
    FROM rated WINDOW w AS (PARTITION BY system_name, device ORDER BY ts_ns)
)
SELECT system_name, device, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns, count(*) AS n_samples,
    max(error) AS max_error, last(next_ns ORDER BY ts_ns) AS recovered_ns
FROM numbered WHERE is_off GROUP BY system_name, device, episode
