-- The load manifest without its number of files, which depends on the size of a day.
SELECT service_date,
    'gold/route_daily_metrics/date=' || service_date AS stage_prefix,
    'route_daily_metrics$' || strftime(service_date, '%Y%m%d') AS partition_label,
    count(*) AS n_rows,
    sum(n_predictions) AS n_predictions
FROM (${route_daily_metrics})
GROUP BY service_date
