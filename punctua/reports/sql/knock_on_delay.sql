WITH trips AS (
    SELECT service_date, trip_id,
        last(vehicle_id ORDER BY stop_sequence, stop_id) AS vehicle_id,
        last(feed_timestamp ORDER BY stop_sequence, stop_id) AS ended,
        first(delay_sec ORDER BY stop_sequence, stop_id) AS start_delay_sec,
        last(delay_sec ORDER BY stop_sequence, stop_id) AS end_delay_sec
    FROM (${final_calls}) WHERE stop_sequence IS NOT NULL GROUP BY service_date, trip_id
)
SELECT service_date, trip_id, vehicle_id, lag(trip_id) OVER w AS previous_trip_id,
    lag(end_delay_sec) OVER w AS previous_end_delay_sec, start_delay_sec,
    previous_end_delay_sec > 300 AND start_delay_sec > 300 AS knocked_on
FROM trips
WHERE vehicle_id <> ''
WINDOW w AS (PARTITION BY service_date, vehicle_id ORDER BY ended, trip_id)
QUALIFY previous_trip_id IS NOT NULL
