SELECT service_date, trip_id,
    first(route_id ORDER BY stop_sequence, stop_id) AS route_id, count(*) AS n_calls,
    first(stop_id ORDER BY stop_sequence, stop_id) AS first_stop_id,
    first(delay_sec ORDER BY stop_sequence, stop_id) AS start_delay_sec,
    last(stop_id ORDER BY stop_sequence, stop_id) AS last_stop_id,
    last(delay_sec ORDER BY stop_sequence, stop_id) AS end_delay_sec,
    max(delay_sec) AS max_delay_sec,
    first(stop_id ORDER BY stop_sequence, stop_id) FILTER (delay_sec > 300) AS first_late_stop_id
FROM (${final_calls})
WHERE stop_sequence IS NOT NULL
GROUP BY service_date, trip_id
