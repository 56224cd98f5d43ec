WITH gold AS (
    SELECT service_date, route_id, ${gold_measures}
    FROM (${bronze_to_silver}) GROUP BY service_date, route_id
), problems AS (
    SELECT request_id, count(*) AS n FROM (${landing_validation_report}) GROUP BY request_id
), gated AS (
    SELECT request_id, run_date,
        CASE WHEN epoch_us(marked_at) - epoch_us(requested_at) <= 21600000000
             THEN coalesce(n, 0) END AS n_problems
    FROM run_requests
    LEFT JOIN landing_folders ON folder_date = run_date
    LEFT JOIN problems USING (request_id)
)
SELECT request_id, run_date,
    CASE WHEN n_problems IS NULL THEN 'not_ready' WHEN n_problems > 0 THEN 'invalid'
         WHEN count(route_id) = 0 THEN 'check_failed' ELSE 'ok' END AS status,
    n_problems,
    CASE WHEN n_problems = 0 THEN coalesce(sum(n_predictions), 0)::BIGINT END AS n_silver_rows,
    CASE WHEN n_problems = 0 THEN count(route_id) END AS n_loaded_rows,
    CASE WHEN n_problems = 0 THEN coalesce(sum(n_trips), 0)::BIGINT END AS n_trips,
    max(max_delay_sec) AS max_delay_sec,
    max(avg_delay_sec) AS worst_avg_delay_sec
FROM gated LEFT JOIN gold ON service_date = run_date AND n_problems = 0
GROUP BY request_id, run_date, n_problems
