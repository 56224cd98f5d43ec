SELECT service_date, route_id, count(*) AS n_calls,
    count(*) FILTER (delay_sec < 0) AS n_early,
    count(*) FILTER (delay_sec BETWEEN 0 AND 300) AS n_on_time,
    count(*) FILTER (delay_sec > 300) AS n_late,
    n_on_time / n_calls AS on_time_share, avg(delay_sec) AS avg_delay_sec
FROM (${final_calls})
GROUP BY service_date, route_id
