-- The lines of the landing files that are not blank. DuckDB accepts NaN, infinities and trailing
-- commas as JSON, so those are looked for in what remains of a line without its strings.
WITH lines AS (
    SELECT folder_date, file_name,
        unnest(parts) AS line, unnest(range(1, len(parts) + 1)) AS line_no
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS parts FROM landing_files)
)
SELECT *,
    json_valid(line) AND NOT regexp_matches(
        regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') AS is_json,
    CASE WHEN is_json AND regexp_matches(line, '^\s*\{') THEN line END AS record
FROM lines
WHERE regexp_matches(line, '\S')
