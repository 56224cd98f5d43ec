WITH readings AS (
    SELECT trip_id, feed_timestamp AS seen, min(delay_sec) AS reading
    FROM (${usable_predictions}) WHERE trip_id <> '' GROUP BY trip_id, feed_timestamp
), marked AS (
    SELECT *,
        NOT coalesce(lag(reading) OVER w > 300 AND seen - lag(seen) OVER w <= 300, false) AS starts,
        lead(seen) OVER w AS next_seen
    FROM readings WINDOW w AS (PARTITION BY trip_id ORDER BY seen)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY trip_id ORDER BY seen) AS alert_no
    FROM marked WHERE reading > 300
)
SELECT trip_id, min(seen) AS started, max(seen) AS last_late, count(*) AS n_readings,
    max(reading) AS peak_delay_sec,
    last(CASE WHEN next_seen - seen <= 300 THEN next_seen END ORDER BY seen) AS recovered_at
FROM numbered
GROUP BY trip_id, alert_no
