WITH delivered AS (
    SELECT *, date_trunc('week', timezone('UTC', landed_at)) AS week FROM (${usable_predictions})
), watermarks AS (
    SELECT week, max(max(feed_timestamp)) OVER (
        ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120 AS watermark
    FROM delivered GROUP BY week
)
SELECT ${live_columns}
FROM delivered JOIN watermarks USING (week)
WHERE watermark IS NULL OR window_sec + 300 > watermark
GROUP BY window_sec, route_id
