WITH listed AS (
    SELECT DISTINCT service_date, trip_id, route_id, direction_id, stop_sequence, stop_id
    FROM (${dated_predictions})
    WHERE trip_id <> '' AND route_id <> '' AND stop_id <> ''
        AND direction_id IS NOT NULL AND stop_sequence IS NOT NULL
), trips AS (
    SELECT service_date, trip_id, route_id, direction_id,
        list(stop_id ORDER BY stop_sequence, stop_id) AS stop_ids,
        row_number() OVER (ORDER BY service_date, trip_id) AS trip_no
    FROM listed GROUP BY service_date, trip_id, route_id, direction_id
)
SELECT route_id, direction_id,
    row_number() OVER (PARTITION BY route_id, direction_id ORDER BY count(*) DESC, min(trip_no))
        AS pattern_no,
    stop_ids, count(*) AS n_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY route_id, direction_id) AS trip_share
FROM trips
GROUP BY route_id, direction_id, stop_ids
