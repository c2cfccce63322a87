-- Delete the lines of every two in a row that occurred before, and every line that occurred before and is long,
-- frequent or its document's only one. A blank line goes with the line above it.
WITH split AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
        count(*) FILTER (content <> '') OVER (PARTITION BY doc_id ORDER BY place) AS line_no
    FROM split
), runs AS (
    SELECT doc_id, line_no, list(content) OVER (PARTITION BY doc_id ORDER BY line_no ROWS 1 PRECEDING) AS run
    FROM lines WHERE content <> ''
), repeats AS (
    SELECT doc_id, line_no FROM runs WHERE len(run) = 2
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, line_no) > 1
), single_repeats AS (
    SELECT doc_id, line_no FROM lines WHERE content <> ''
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1 AND (
        length(content) >= 40
        OR count(DISTINCT doc_id) OVER (PARTITION BY content) >= 5
        OR count(*) OVER (PARTITION BY doc_id) = 1
    )
), removed AS (
    SELECT doc_id, unnest([line_no - 1, line_no]) AS line_no, true AS is_removed FROM repeats
    UNION
    SELECT doc_id, line_no, true FROM single_repeats
)
SELECT doc_id, count(*) FILTER (content <> '') AS n_lines,
    count(*) FILTER (content <> '' AND is_removed) AS n_removed_lines,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), '') END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
