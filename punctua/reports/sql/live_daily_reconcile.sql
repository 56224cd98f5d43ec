WITH live AS (
    SELECT service_date, route_id, count(*) AS n, avg(delay_sec) AS mean
    FROM (${usable_predictions}) GROUP BY service_date, route_id
), daily AS (
    SELECT service_date, route_id, count(*) AS n, avg(delay_sec) AS mean
    FROM (${clean_predictions}) GROUP BY service_date, route_id
)
SELECT service_date, route_id, live.n AS live_predictions, live.mean AS live_avg_delay_sec,
    coalesce(daily.n, 0) AS daily_predictions, daily.mean AS daily_avg_delay_sec,
    live_predictions - daily_predictions AS extra_predictions
FROM live LEFT JOIN daily USING (service_date, route_id)
