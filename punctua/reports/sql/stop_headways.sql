WITH services AS (
    SELECT service_date, trip_id, route_id, direction_id FROM (${dated_predictions})
    WHERE route_id <> '' AND direction_id IS NOT NULL
    GROUP BY service_date, trip_id, route_id, direction_id
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id ORDER BY count(*) DESC, route_id, direction_id) = 1
), gaps AS (
    SELECT *, arrived - lag(arrived) OVER (
        PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY arrived) AS headway
    FROM (${trip_halts}) JOIN services USING (service_date, trip_id)
)
SELECT service_date, route_id, direction_id, stop_id, count(*) AS n_headways,
    avg(headway) AS avg_headway_sec, max(headway) AS max_headway_sec,
    count(*) FILTER (headway < 60) AS n_bunched,
    sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait_sec
FROM gaps
WHERE headway <= 3600
GROUP BY service_date, route_id, direction_id, stop_id
