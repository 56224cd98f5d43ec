WITH complete AS (
    SELECT *, ${copy_number} AS copy_no FROM (${complete_predictions})
), outcomes AS (
    SELECT service_date,
        CASE WHEN trip_id IS NULL THEN 'null_trip' WHEN route_id IS NULL THEN 'null_route'
             WHEN stop_id IS NULL THEN 'null_stop' WHEN delay_sec IS NULL THEN 'null_delay'
        END AS outcome
    FROM (${dated_predictions})
    UNION ALL
    SELECT c.service_date,
        CASE WHEN c.copy_no = 1 THEN 'kept'
             WHEN c.stop_sequence IS NOT DISTINCT FROM k.stop_sequence
                 AND c.delay_sec = k.delay_sec AND c.route_id = k.route_id
                 AND c.direction_id IS NOT DISTINCT FROM k.direction_id
                 AND c.vehicle_id IS NOT DISTINCT FROM k.vehicle_id THEN 'duplicate'
             WHEN c.stop_sequence <> k.stop_sequence THEN 'other_visit'
             ELSE 'conflict' END
    FROM complete c JOIN complete k USING (trip_id, stop_id, feed_timestamp)
    WHERE k.copy_no = 1
)
SELECT service_date, outcome, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY service_date) AS share
FROM outcomes
WHERE outcome IS NOT NULL
GROUP BY service_date, outcome
