-- A select list: the daily measures of a group of clean predictions.
avg(delay_sec) AS avg_delay_sec,
max(delay_sec) AS max_delay_sec,
list(delay_sec ORDER BY delay_sec)[(9 * count(*) + 9) // 10] AS p90_delay_sec,
avg((delay_sec > 300)::INT) AS pct_late,
count(DISTINCT trip_id) AS n_trips,
count(*) AS n_predictions
