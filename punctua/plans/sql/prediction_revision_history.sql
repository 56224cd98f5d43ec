WITH marked AS (
    SELECT *, delay_sec IS DISTINCT FROM lag(delay_sec) OVER (
        PARTITION BY service_date, trip_id, stop_id ORDER BY feed_timestamp) AS changed
    FROM (${clean_predictions}) WHERE trip_id <> '' AND stop_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY service_date, trip_id, stop_id ORDER BY feed_timestamp) AS version_no
    FROM marked
)
SELECT service_date, trip_id, stop_id, version_no, delay_sec, min(feed_timestamp) AS valid_from,
    lead(min(feed_timestamp)) OVER (
        PARTITION BY service_date, trip_id, stop_id ORDER BY version_no) AS valid_to,
    count(*) AS n_predictions
FROM numbered
GROUP BY service_date, trip_id, stop_id, version_no, delay_sec
