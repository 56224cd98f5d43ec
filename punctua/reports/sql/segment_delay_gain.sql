WITH passages AS (
    SELECT route_id, stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id,
        lead(delay_sec::BIGINT) OVER w - delay_sec AS gain
    FROM (${final_calls}) WHERE stop_sequence IS NOT NULL
    WINDOW w AS (PARTITION BY service_date, trip_id ORDER BY stop_sequence, stop_id)
)
SELECT route_id, from_stop_id, to_stop_id, count(*) AS n_passages,
    sum(gain)::BIGINT AS total_gain_sec, avg(gain) AS avg_gain_sec, max(gain) AS max_gain_sec
FROM passages
WHERE to_stop_id IS NOT NULL
GROUP BY route_id, from_stop_id, to_stop_id
