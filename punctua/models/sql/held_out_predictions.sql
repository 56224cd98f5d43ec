-- The examples that the final-delay model scores, without the score.
SELECT p.feed_timestamp, trip_id, stop_id,
    p.delay_sec AS feed_delay_sec, c.delay_sec AS final_delay_sec
FROM (${clean_predictions}) p JOIN (${final_calls}) c USING (service_date, trip_id, stop_id)
WHERE p.feed_timestamp < c.feed_timestamp AND service_date >= '2026-11-02'
