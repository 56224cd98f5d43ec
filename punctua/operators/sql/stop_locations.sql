SELECT stop_id,
    list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS latitude,
    list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS longitude
FROM (${dated_positions})
WHERE current_status = 1 AND stop_id <> '' AND located
GROUP BY stop_id
