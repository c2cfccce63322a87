SELECT run_no, r.start_ns AS run_start_ns, r.end_ns AS run_end_ns, r.end_ns - r.start_ns AS run_duration_ns,
    run_no IN (SELECT run_no FROM runs WHERE end_ns IS NOT NULL ORDER BY end_ns DESC, run_no DESC LIMIT 1)
        AS is_last_completed,
    count(m.start_ns) OVER (PARTITION BY run_no ORDER BY m.start_ns)::INT AS mode_index,
    mode_name, m.start_ns AS mode_start_ns, m.end_ns AS mode_end_ns, m.end_ns - m.start_ns AS mode_duration_ns
FROM runs r LEFT JOIN run_modes m USING (run_no)
