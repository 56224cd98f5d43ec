SELECT ${live_columns}
FROM (${usable_predictions})
GROUP BY window_sec, route_id
