SELECT service_date, trip_id, stop_id,
    last(route_id ORDER BY feed_timestamp) AS route_id,
    last(vehicle_id ORDER BY feed_timestamp) AS vehicle_id,
    last(stop_sequence ORDER BY feed_timestamp) AS stop_sequence,
    min(feed_timestamp) AS first_seen, max(feed_timestamp) AS last_seen,
    first(delay_sec ORDER BY feed_timestamp) AS first_delay_sec,
    last(delay_sec ORDER BY feed_timestamp) AS final_delay_sec,
    count(*) AS n_predictions
FROM (${clean_predictions})
WHERE trip_id <> '' AND stop_id <> ''
GROUP BY service_date, trip_id, stop_id
