WITH runs AS (
    SELECT run_date AS service_date, max(requested_at) AS last_run FROM run_requests GROUP BY run_date
)
SELECT service_date, timezone('UTC', last_run) AS last_run_at, count(landed_at) AS n_rows,
    count(landed_at) FILTER (last_run IS NULL OR landed_at > last_run) AS n_rows_unseen,
    CASE WHEN n_rows = 0 THEN 'no_data' WHEN last_run IS NULL THEN 'never_run'
         WHEN n_rows_unseen > 0 THEN 'stale' ELSE 'current' END AS status
FROM (${dated_predictions}) FULL JOIN runs USING (service_date)
GROUP BY service_date, last_run
