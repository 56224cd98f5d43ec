WITH next_stops AS (
    SELECT * FROM (${clean_predictions}) WHERE trip_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, feed_timestamp ORDER BY stop_sequence NULLS LAST, stop_id) = 1
)
SELECT p.trip_id, p.feed_timestamp, p.route_id, p.vehicle_id, p.stop_id, p.delay_sec,
    p.feed_timestamp - f.feed_timestamp AS position_age_sec, f.latitude, f.longitude
FROM next_stops p LEFT JOIN (${clean_fixes}) f
    ON f.vehicle_id = p.vehicle_id
    AND f.feed_timestamp BETWEEN p.feed_timestamp - 120 AND p.feed_timestamp
QUALIFY row_number() OVER (PARTITION BY p.trip_id, p.feed_timestamp ORDER BY position_age_sec) = 1
