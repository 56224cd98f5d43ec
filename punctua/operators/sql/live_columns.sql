-- A select list: a live row, for usable predictions grouped by window_sec and route_id.
make_timestamp(window_sec * 1000000) AS window_start,
make_timestamp((window_sec + 300) * 1000000) AS window_end,
route_id,
avg(delay_sec) AS avg_delay_sec,
count(*) AS n_predictions
