WITH routes AS (
    SELECT service_date, route_id, count(*) FILTER (delay_sec > 300) AS n_late, count(*) AS n,
        avg(delay_sec) AS avg_delay_sec
    FROM (${clean_predictions}) GROUP BY service_date, route_id
)
SELECT service_date,
    (row_number() OVER (PARTITION BY service_date ORDER BY n_late / n DESC, n DESC, route_id))::INT
        AS place,
    route_id, n_late / n AS pct_late, avg_delay_sec, n AS n_predictions,
    sum(n_late) OVER network / sum(n) OVER network AS network_pct_late
FROM routes
WINDOW network AS (PARTITION BY service_date)
QUALIFY place <= 5
