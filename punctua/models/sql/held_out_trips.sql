-- The trips that the late-trip classifier scores, without the score.
SELECT service_date, trip_id, min(feed_timestamp) + 300 AS cutoff,
    last(delay_sec ORDER BY feed_timestamp, stop_sequence NULLS LAST, stop_id) > 300 AS ended_late
FROM (${clean_predictions})
WHERE trip_id <> '' AND stop_id <> '' AND service_date >= '2026-11-02'
GROUP BY service_date, trip_id
HAVING max(feed_timestamp) > cutoff
