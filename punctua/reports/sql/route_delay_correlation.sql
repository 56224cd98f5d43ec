WITH served AS (
    SELECT DISTINCT route_id, stop_id FROM (${usable_predictions})
    WHERE route_id <> '' AND stop_id <> ''
), pairs AS (
    SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS n_shared_stops
    FROM served a JOIN served b ON a.stop_id = b.stop_id AND a.route_id < b.route_id
    GROUP BY route_a, route_b
), series AS (${route_window_delay})
SELECT route_a, route_b, n_shared_stops, count(*) AS n_windows,
    CASE WHEN count(DISTINCT a.avg_delay_sec) > 1 AND count(DISTINCT b.avg_delay_sec) > 1
         THEN corr(a.avg_delay_sec, b.avg_delay_sec) END AS correlation
FROM pairs
JOIN series a ON a.route_id = route_a
JOIN series b ON b.route_id = route_b AND b.window_start = a.window_start
GROUP BY route_a, route_b, n_shared_stops
HAVING count(*) >= 3
