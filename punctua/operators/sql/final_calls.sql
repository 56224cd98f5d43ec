SELECT * FROM (${clean_predictions})
WHERE trip_id <> '' AND stop_id <> ''
QUALIFY feed_timestamp = max(feed_timestamp) OVER (PARTITION BY service_date, trip_id, stop_id)
