-- Each week's and route's delays in order, which the estimated percentiles stand for.
SELECT date_trunc('week', service_date)::DATE AS week_start, route_id,
    list(delay_sec ORDER BY delay_sec) AS delays
FROM (${clean_predictions})
GROUP BY week_start, route_id
