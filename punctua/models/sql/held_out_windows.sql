-- The windows that are forecast, without the forecast.
SELECT w.window_start, w.route_id, p.avg_delay_sec AS previous_avg_delay_sec, w.avg_delay_sec
FROM (${route_window_delay}) w
JOIN (${route_window_delay}) p ON p.route_id = w.route_id AND p.window_end = w.window_start
WHERE w.window_start >= '2026-11-02 05:00:00'
