-- The profiles that routes are clustered by.
WITH clean AS (
    SELECT route_id, hour(local_time) AS h, (delay_sec > 300)::INT AS late
    FROM (${clean_predictions}) WHERE route_id <> ''
)
SELECT route_id,
    coalesce(avg(late) FILTER (h BETWEEN 6 AND 9), avg(late)) AS late_morning,
    coalesce(avg(late) FILTER (h BETWEEN 10 AND 15), avg(late)) AS late_midday,
    coalesce(avg(late) FILTER (h BETWEEN 16 AND 19), avg(late)) AS late_evening,
    coalesce(avg(late) FILTER (h NOT BETWEEN 6 AND 19), avg(late)) AS late_night
FROM clean
GROUP BY route_id
