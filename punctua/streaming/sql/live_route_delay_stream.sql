WITH records AS (
    SELECT route_id, coalesce(arrival_delay, departure_delay) AS delay_sec,
        floor(feed_timestamp / 300)::BIGINT * 300 AS window_sec
    FROM (${landing_day_scan})
)
SELECT ${live_columns}
FROM records
WHERE window_sec IS NOT NULL AND route_id IS NOT NULL AND delay_sec IS NOT NULL
GROUP BY window_sec, route_id
