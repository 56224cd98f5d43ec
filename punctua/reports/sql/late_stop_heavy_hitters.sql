SELECT stop_id, count(*) AS approx_late, (sum(count(*)) OVER ())::BIGINT AS n_late_total
FROM (${usable_predictions})
WHERE delay_sec > 300 AND stop_id <> ''
GROUP BY stop_id
QUALIFY 200 * approx_late >= n_late_total
