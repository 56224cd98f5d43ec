SELECT service_date, stop_id, count(DISTINCT route_id) AS n_routes, ${gold_measures}
FROM (${clean_predictions})
GROUP BY service_date, stop_id
