SELECT make_timestamp(start * 1000000) AS window_start,
    make_timestamp((start + 900) * 1000000) AS window_end,
    route_id, avg(delay_sec) AS avg_delay_sec, count(*) AS n_predictions,
    max(delay_sec) AS max_delay_sec, avg((delay_sec > 300)::INT) AS pct_late
FROM (
    SELECT *, unnest([window_sec, window_sec - 300, window_sec - 600]) AS start
    FROM (${usable_predictions}))
GROUP BY start, route_id
