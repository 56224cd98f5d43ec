WITH centred AS (
    SELECT * EXCLUDE (window_end), median(avg_delay_sec) OVER (PARTITION BY route_id) AS median_sec
    FROM (${route_window_delay})
), spread AS (
    SELECT *, median(abs(avg_delay_sec - median_sec)) OVER (PARTITION BY route_id) AS mad_sec
    FROM centred
)
SELECT *, 0.6745 * (avg_delay_sec - median_sec) / mad_sec AS score
FROM spread
WHERE mad_sec > 0 AND score > 3.5
