-- Every row that the silver stream may keep. It keeps one per snapshot, trip and stop.
SELECT feed_timestamp, trip_id, stop_id, service_date,
    route_id, direction_id, vehicle_id, stop_sequence, delay_sec
FROM (${complete_predictions})
