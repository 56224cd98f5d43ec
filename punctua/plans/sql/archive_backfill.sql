SELECT service_date, route_id, ${gold_measures}
FROM (${bronze_to_silver})
WHERE service_date IN (SELECT folder_date FROM landing_folders WHERE marked_at IS NOT NULL)
GROUP BY service_date, route_id
