WITH reports AS (
    SELECT * FROM (${dated_positions}) WHERE vehicle_id <> '' AND route_id <> ''
), fleets AS (
    SELECT service_date, route_id, window_sec, count(DISTINCT vehicle_id) AS fleet
    FROM reports GROUP BY service_date, route_id, window_sec
), days AS (
    SELECT service_date, route_id, count(DISTINCT vehicle_id) AS n_vehicles
    FROM reports GROUP BY service_date, route_id
)
SELECT service_date, route_id, n_vehicles, max(fleet) AS peak_vehicles,
    make_timestamp(first(window_sec ORDER BY fleet DESC, window_sec) * 1000000) AS peak_window_start,
    (5 * sum(fleet))::BIGINT AS vehicle_minutes
FROM fleets JOIN days USING (service_date, route_id)
GROUP BY service_date, route_id, n_vehicles
