SELECT ['direction', 'route', 'day', 'all'][
        1 + grouping(service_date) + grouping(route_id) + grouping(direction_id)] AS level,
    service_date, route_id, direction_id,
    avg(delay_sec) AS avg_delay_sec, max(delay_sec) AS max_delay_sec,
    avg((delay_sec > 300)::INT) AS pct_late,
    count(DISTINCT trip_id) AS n_trips, count(*) AS n_predictions
FROM (${clean_predictions})
GROUP BY ROLLUP (service_date, route_id, direction_id)
HAVING count(*) > 0
