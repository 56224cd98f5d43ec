WITH lines AS (
    SELECT *, array_to_string(list_filter(
        ['feed_timestamp', 'route_id', 'stop_id', 'trip_id'],
        lambda k: NOT list_contains(json_keys(record), k)), ',') AS absent
    FROM (${trip_update_lines})
), requests AS (
    SELECT r.*, f.folder_date, f.marked_at,
        (SELECT count(*) FROM landing_files l
         WHERE l.folder_date = r.run_date AND file_name GLOB 'trip_updates_*.json') AS n_files,
        (SELECT count(record) FROM lines l WHERE l.folder_date = r.run_date) AS n_rows
    FROM run_requests r LEFT JOIN landing_folders f ON f.folder_date = r.run_date
), found AS (
    SELECT * FROM requests WHERE folder_date IS NOT NULL
), problems AS (
    SELECT request_id, run_date, 1 AS step, 'no_folder' AS rule
    FROM requests WHERE folder_date IS NULL
    UNION ALL BY NAME
    SELECT request_id, run_date, 2 AS step, 'no_marker' AS rule FROM found WHERE marked_at IS NULL
    UNION ALL BY NAME
    SELECT request_id, run_date, 3 AS step, 'too_few_files' AS rule, n_files AS n_found
    FROM found WHERE n_files < coalesce(min_files, 1)
    UNION ALL BY NAME
    SELECT request_id, run_date, 4 AS step, file_name, line_no, nullif(absent, '') AS missing_keys,
        CASE WHEN NOT is_json THEN 'invalid_json' WHEN record IS NULL THEN 'not_object'
             ELSE 'missing_keys' END AS rule
    FROM found JOIN lines USING (folder_date) WHERE record IS NULL OR absent <> ''
    UNION ALL BY NAME
    SELECT request_id, run_date, 5 AS step, 'too_few_rows' AS rule, n_rows AS n_found
    FROM found WHERE n_rows < coalesce(min_rows, 1)
)
SELECT request_id, run_date,
    row_number() OVER (PARTITION BY request_id ORDER BY step, file_name, line_no) AS problem_no,
    rule, file_name, line_no, missing_keys, n_found
FROM problems
