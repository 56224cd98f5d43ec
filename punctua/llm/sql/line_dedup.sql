-- Each document without the lines that a later occurrence of a three-line window covers.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
worded AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM lines
    WHERE trimmed <> ''
),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [trimmed, lead(trimmed) OVER onward, lead(trimmed, 2) OVER onward] AS content
    FROM worded
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT doc_id, first_line, last_line
    FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS is_removed
    FROM later
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '')
       END AS text,
       count(line) AS n_lines,
       count(is_removed) AS n_removed_lines
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
