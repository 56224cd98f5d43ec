SELECT service_date, route_id, limit_sec,
    count(*) AS n_predictions, avg(delay_sec) AS avg_delay_sec, max(delay_sec) AS max_delay_sec,
    count(*) FILTER (NOT plausible) AS n_implausible,
    avg(delay_sec) FILTER (plausible) AS plausible_avg_delay_sec,
    max(delay_sec) FILTER (plausible) AS plausible_max_delay_sec
FROM (
    SELECT *, delay_sec BETWEEN -limit_sec AND limit_sec AS plausible
    FROM (${clean_predictions}), unnest([900, 1800, 3600, 7200]) AS limits(limit_sec)
)
GROUP BY service_date, route_id, limit_sec
HAVING n_implausible > 0
