SELECT service_date, count(feed_timestamp) AS row_count,
    row_count - count(trip_id) AS null_trip_id,
    row_count - count(route_id) AS null_route_id,
    row_count - count(direction_id) AS null_direction_id,
    row_count - count(vehicle_id) AS null_vehicle_id,
    row_count - count(stop_id) AS null_stop_id,
    row_count - count(stop_sequence) AS null_stop_sequence,
    row_count - count(arrival_delay) AS null_arrival_delay,
    row_count - count(departure_delay) AS null_departure_delay
FROM (SELECT DISTINCT run_date AS service_date FROM run_requests)
LEFT JOIN (${dated_predictions}) USING (service_date)
GROUP BY service_date
