WITH runs AS (SELECT request_id, run_date, status FROM (${daily_batch_run}))
SELECT request_id, run_date, 'wait_for_day_complete' AS failed_step, 1::BIGINT AS problem_no,
    'missing _SUCCESS marker' AS message
FROM runs WHERE status = 'not_ready'
UNION ALL
SELECT request_id, run_date, 'post_load_quality_check', 1, 'loaded table has 0 rows for this date'
FROM runs WHERE status = 'check_failed'
UNION ALL
SELECT request_id, run_date, 'validate_landing_data', problem_no,
    CASE rule
        WHEN 'too_few_files' THEN
            format('expected at least {} trip_updates files, found {}', coalesce(min_files, 1), n_found)
        WHEN 'invalid_json' THEN format('{}:{} is not valid JSON', file_name, line_no)
        WHEN 'not_object' THEN format('{}:{} is not a JSON object', file_name, line_no)
        WHEN 'missing_keys' THEN
            format('{}:{} missing keys [''{}'']', file_name, line_no, replace(missing_keys, ',', ''', '''))
        WHEN 'too_few_rows' THEN
            format('expected at least {} rows, found {}', coalesce(min_rows, 1), n_found)
    END
FROM runs
JOIN (${landing_validation_report}) USING (request_id, run_date)
JOIN run_requests USING (request_id, run_date)
WHERE status = 'invalid'
