WITH records AS (
    SELECT *, folder_date AS service_date, coalesce(arrival_delay, departure_delay) AS delay_sec
    FROM (${landing_day_scan})
)
SELECT service_date, make_timestamp(feed_timestamp * 1000000) AS event_time,
    trip_id, route_id, direction_id, vehicle_id, stop_id, stop_sequence, delay_sec
FROM records
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL AND delay_sec IS NOT NULL
QUALIFY ${copy_number} = 1
