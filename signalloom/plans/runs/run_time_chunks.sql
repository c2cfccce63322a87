WITH starts AS (
    SELECT *, unnest(range(start_ns, end_ns, 360000000000000)) AS chunk_start_ns FROM runs WHERE end_ns > start_ns
), chunks AS (
    SELECT run_no, ((chunk_start_ns - start_ns) // 360000000000000)::INT AS chunk_no, chunk_start_ns,
        least(chunk_start_ns + 360000000000000, end_ns) AS chunk_end_ns
    FROM starts
)
SELECT chunks.*, count(ts_ns) AS n_rows
FROM chunks LEFT JOIN signals_scalar ON ts_ns >= chunk_start_ns AND ts_ns < chunk_end_ns
GROUP BY ALL
