-- The exact numbers of distinct ids that the sketches estimate.
SELECT period, date_trunc(period, service_date)::DATE AS period_start, count(*) AS n_predictions,
    count(DISTINCT trip_id) AS trips,
    count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT stop_id) AS stops
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM (${clean_predictions}))
GROUP BY period, period_start
