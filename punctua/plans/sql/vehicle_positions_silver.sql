SELECT service_date, make_timestamp(feed_timestamp * 1000000) AS event_time,
    vehicle_id, trip_id, route_id, latitude, longitude, current_status, stop_id
FROM (${clean_fixes})
