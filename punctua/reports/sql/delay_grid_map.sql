WITH delays AS (
    SELECT trip_id, window_sec, avg(delay_sec) AS delay
    FROM (${usable_predictions}) WHERE trip_id <> '' GROUP BY trip_id, window_sec
)
SELECT floor(latitude * 128)::INT AS cell_y, floor(longitude * 128)::INT AS cell_x,
    count(*) AS n_fixes, count(DISTINCT vehicle_id) AS n_vehicles,
    avg(delay) AS avg_delay_sec, avg((delay > 300)::INT) AS pct_late
FROM (${clean_fixes}) JOIN delays USING (trip_id, window_sec)
GROUP BY cell_y, cell_x
