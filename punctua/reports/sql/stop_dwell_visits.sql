WITH marked AS (
    SELECT *, NOT coalesce(
        lag(current_status) OVER w = 1 AND lag(stop_id) OVER w = stop_id
        AND lag(trip_id) OVER w IS NOT DISTINCT FROM trip_id
        AND feed_timestamp - lag(feed_timestamp) OVER w <= 300, false) AS starts
    FROM (${clean_fixes}) WINDOW w AS (PARTITION BY vehicle_id ORDER BY feed_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vehicle_id ORDER BY feed_timestamp) AS visit
    FROM marked WHERE current_status = 1 AND stop_id <> ''
)
SELECT vehicle_id, min(feed_timestamp) AS arrived, max(feed_timestamp) AS departed, trip_id,
    first(route_id ORDER BY feed_timestamp) AS route_id, stop_id,
    departed - arrived AS dwell_sec, count(*) AS n_fixes
FROM numbered
GROUP BY vehicle_id, visit, trip_id, stop_id
