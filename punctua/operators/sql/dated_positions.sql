-- Every landed position with its service date, its live window and whether it can be on the map.
SELECT *,
    timezone('America/New_York', to_timestamp(feed_timestamp))::DATE AS service_date,
    floor(feed_timestamp / 300)::BIGINT * 300 AS window_sec,
    abs(latitude) <= 90 AND abs(longitude) <= 180
        AND NOT (latitude = 0 AND longitude = 0) AS located
FROM vehicle_positions
