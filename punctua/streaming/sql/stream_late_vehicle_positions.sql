SELECT DISTINCT w.vehicle_id, w.trip_id, w.feed_timestamp,
    p.feed_timestamp AS position_timestamp, p.latitude, p.longitude
FROM (
    SELECT DISTINCT vehicle_id, trip_id, feed_timestamp FROM (${dated_predictions})
    WHERE vehicle_id <> '' AND trip_id <> '' AND delay_sec > 300) w
JOIN (${dated_positions}) p
    ON p.vehicle_id = w.vehicle_id
    AND p.feed_timestamp BETWEEN w.feed_timestamp - 60 AND w.feed_timestamp
WHERE p.located
