WITH marked AS (
    SELECT service_date, window_sec, max(feed_timestamp) OVER (
        ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM (${usable_predictions})
)
SELECT service_date, watermark_sec, count(*) AS n_rows,
    count(*) FILTER (window_sec + 300 <= high_mark - watermark_sec) AS n_lost,
    n_lost / n_rows AS lost_share
FROM (SELECT *, unnest([0, 120, 600, 3600, 86400]) AS watermark_sec FROM marked)
GROUP BY service_date, watermark_sec
