WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY stop_id, route_id) AS n_arrivals
    FROM (${stop_dwell_visits}) WHERE route_id <> ''
), waits AS (
    SELECT a.stop_id, a.route_id AS from_route_id, b.route_id AS to_route_id, a.n_arrivals,
        min(b.departed) - a.arrived AS wait_sec
    FROM visits a JOIN visits b
        ON a.stop_id = b.stop_id AND a.route_id <> b.route_id
        AND b.departed BETWEEN a.arrived AND a.arrived + 1800
    GROUP BY a.stop_id, a.route_id, b.route_id, a.n_arrivals, a.vehicle_id, a.arrived
)
SELECT stop_id, from_route_id, to_route_id, n_arrivals, count(*) AS n_connections,
    count(*) / n_arrivals AS connection_share, avg(wait_sec) AS avg_wait_sec,
    list(wait_sec ORDER BY wait_sec)[(9 * count(*) + 9) // 10] AS p90_wait_sec
FROM waits
GROUP BY stop_id, from_route_id, to_route_id, n_arrivals
