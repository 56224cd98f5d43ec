WITH clean AS (
    SELECT *, service_date IN (
        SELECT run_date FROM run_requests GROUP BY run_date HAVING count(*) > 1) AS backfilled
    FROM (${complete_predictions})
    WHERE service_date IN (SELECT run_date FROM run_requests GROUP BY run_date HAVING count(*) > 1)
        OR timezone('America/New_York', landed_at)::DATE <= service_date
    QUALIFY ${copy_number} = 1
)
SELECT service_date, route_id, backfilled, ${gold_measures}
FROM clean
GROUP BY service_date, route_id, backfilled
