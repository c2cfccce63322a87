WITH delivered AS (
    SELECT run_no, reading,
        1 + (logged_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00')::INT
            + (logged_at >= TIMESTAMPTZ '2025-03-15 00:00:00+00')::INT
            + (logged_at >= TIMESTAMPTZ '2025-03-22 00:00:00+00')::INT AS delivery,
        row_number() OVER (PARTITION BY run_no, system_name, variable_name, ts_ns ORDER BY logged_at) = 1 AS is_new
    FROM signals_scalar JOIN runs ON ts_ns >= start_ns AND ts_ns < end_ns
    WHERE isfinite(reading)
), added AS (
    SELECT delivery, run_no, count(*) AS offered, count(*) FILTER (is_new) AS inserted, sum(reading) FILTER (is_new) AS total
    FROM delivered GROUP BY ALL
)
SELECT delivery, run_no, offered, inserted, sum(inserted) OVER w::BIGINT AS stored_rows, sum(total) OVER w AS reading_sum
FROM added WINDOW w AS (PARTITION BY run_no ORDER BY delivery)
