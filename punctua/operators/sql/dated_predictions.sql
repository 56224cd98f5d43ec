-- Every landed prediction with its delay, local time, service date and live window.
SELECT *,
    coalesce(arrival_delay, departure_delay) AS delay_sec,
    timezone('America/New_York', to_timestamp(feed_timestamp)) AS local_time,
    local_time::DATE AS service_date,
    floor(feed_timestamp / 300)::BIGINT * 300 AS window_sec
FROM trip_updates
