SELECT * FROM (${dated_positions})
WHERE vehicle_id <> '' AND located
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, feed_timestamp
    ORDER BY latitude, longitude, trip_id NULLS LAST, route_id NULLS LAST,
        stop_id NULLS LAST, current_status NULLS LAST) = 1
