SELECT ts_ns, make_timestamp(ts_ns // 1000) AS ts_utc, cycle_name, cycle_no,
    cycle_name IS NOT NULL AND ts_ns = min(ts_ns) OVER (PARTITION BY cycle_name) AS first_of_name
FROM machine_samples WHERE cycle_name IS NOT NULL OR cycle_no IS NOT NULL
