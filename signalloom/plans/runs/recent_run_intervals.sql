WITH starts AS (
    SELECT reading AS run_no, ts_ns AS start_ns FROM long_samples
    WHERE system_name = 'CTRL' AND variable_name = 'RUN:NUMBER' AND ts_ns <= 1742515200000417331
    QUALIFY reading IS DISTINCT FROM lag(reading) OVER (ORDER BY ts_ns)
), windows AS (
    SELECT 1742515200000417331 - (3 ** step)::HUGEINT * 86400000000000 AS from_ns FROM range(12) AS steps(step)
), sufficient AS (
    SELECT from_ns FROM windows JOIN starts ON start_ns >= from_ns GROUP BY from_ns HAVING count(*) >= 2
)
SELECT run_no, start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, (end_ns - start_ns) / 3.6e12 AS duration_h
FROM starts WHERE start_ns >= coalesce((SELECT max(from_ns) FROM sufficient), start_ns)
