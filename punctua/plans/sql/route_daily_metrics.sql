SELECT service_date, route_id, ${gold_measures}
FROM (${clean_predictions})
GROUP BY service_date, route_id
