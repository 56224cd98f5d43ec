SELECT vehicle_id, feed_timestamp, trip_id, route_id, latitude, longitude, current_status, stop_id
FROM (${clean_fixes})
QUALIFY feed_timestamp = max(feed_timestamp) OVER (PARTITION BY vehicle_id)
