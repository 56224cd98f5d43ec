WITH last_requests AS (
    SELECT run_date AS service_date, request_id, requested_at FROM run_requests
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY requested_at DESC, request_id DESC) = 1
), clean AS (
    SELECT * FROM (${complete_predictions}) JOIN last_requests USING (service_date)
    WHERE landed_at <= requested_at
    QUALIFY ${copy_number} = 1
)
SELECT service_date, route_id, request_id, ${gold_measures}
FROM clean
GROUP BY service_date, route_id, request_id
