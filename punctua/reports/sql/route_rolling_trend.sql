WITH clean AS (${clean_predictions}),
history AS (
    SELECT d.service_date, d.route_id, d.service_date - c.service_date AS age, c.delay_sec
    FROM (SELECT DISTINCT service_date, route_id FROM clean) d
    JOIN clean c ON c.route_id = d.route_id AND d.service_date - c.service_date BETWEEN 0 AND 13
)
SELECT service_date, route_id,
    count(DISTINCT age) FILTER (age < 7) AS n_days_7d,
    count(*) FILTER (age < 7) AS n_predictions_7d,
    avg(delay_sec) FILTER (age < 7) AS avg_delay_7d,
    avg((delay_sec > 300)::INT) FILTER (age < 7) AS pct_late_7d,
    avg(delay_sec) FILTER (age >= 7) AS avg_delay_prior_7d,
    avg((delay_sec > 300)::INT) FILTER (age >= 7) AS pct_late_prior_7d
FROM history
GROUP BY service_date, route_id
