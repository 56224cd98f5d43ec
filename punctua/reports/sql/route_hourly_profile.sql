SELECT route_id, CASE WHEN isodow(local_time) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type,
    hour(local_time)::INT AS local_hour,
    avg(delay_sec) AS avg_delay_sec, avg((delay_sec > 300)::INT) AS pct_late,
    count(DISTINCT service_date) AS n_days, count(*) AS n_predictions
FROM (${clean_predictions})
GROUP BY route_id, day_type, local_hour
