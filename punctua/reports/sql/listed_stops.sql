-- The stops that each day's trips list, in the order in which they are served.
SELECT DISTINCT service_date, trip_id, stop_sequence, stop_id
FROM (${dated_predictions})
WHERE trip_id <> '' AND stop_id <> '' AND stop_sequence IS NOT NULL
ORDER BY stop_sequence, stop_id
