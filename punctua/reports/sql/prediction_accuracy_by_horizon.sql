WITH errors AS (
    SELECT p.route_id, c.feed_timestamp - p.feed_timestamp AS lead_sec,
        p.delay_sec::DOUBLE - c.delay_sec AS error
    FROM (${clean_predictions}) p JOIN (${final_calls}) c USING (service_date, trip_id, stop_id)
)
SELECT route_id, least(lead_sec // 300 * 300, 1800)::INT AS lead_from_sec, count(*) AS n_predictions,
    avg(error) AS bias_sec, avg(abs(error)) AS mae_sec, sqrt(avg(error * error)) AS rmse_sec
FROM errors
WHERE lead_sec > 0
GROUP BY route_id, lead_from_sec
