SELECT make_timestamp(s.ts_ns // 1000)::DATE AS utc_day, cycle_name, count(*) AS n_shots,
    sum(shot) AS total_charge, avg(shot) AS mean_charge, max(shot) AS max_charge
FROM (SELECT ts_ns, shot FROM machine_samples WHERE shot IS NOT NULL) s
ASOF JOIN (SELECT ts_ns, cycle_name FROM machine_samples WHERE cycle_name IS NOT NULL) c ON s.ts_ns >= c.ts_ns
WHERE s.ts_ns - c.ts_ns < 1000000000 GROUP BY ALL
