SELECT service_date, trip_id, stop_id,
    min(feed_timestamp) AS arrived, max(feed_timestamp) AS departed
FROM (${dated_positions})
WHERE current_status = 1 AND trip_id <> '' AND stop_id <> ''
GROUP BY service_date, trip_id, stop_id
