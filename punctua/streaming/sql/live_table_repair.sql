SELECT ${live_columns},
    CASE count(*) FILTER (epoch_us(landed_at) > (window_sec + 420) * 1000000)
        WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM (${usable_predictions})
GROUP BY window_sec, route_id
