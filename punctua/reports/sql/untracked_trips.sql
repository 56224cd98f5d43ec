WITH sightings AS (
    SELECT service_date, trip_id, route_id, feed_timestamp, 'no_positions' AS lacking
    FROM (${dated_predictions})
    UNION ALL
    SELECT service_date, trip_id, route_id, feed_timestamp, 'no_predictions' FROM (${dated_positions})
)
SELECT service_date, trip_id, min(lacking) AS finding, min(nullif(route_id, '')) AS route_id,
    min(feed_timestamp) AS first_seen, max(feed_timestamp) AS last_seen,
    count(DISTINCT feed_timestamp) AS n_snapshots
FROM sightings
WHERE trip_id <> ''
GROUP BY service_date, trip_id
HAVING count(DISTINCT lacking) = 1
