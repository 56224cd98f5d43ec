WITH times AS (
    SELECT 'trip_updates' AS feed_type, feed_timestamp FROM trip_updates
    UNION
    SELECT 'vehicle_positions', feed_timestamp FROM vehicle_positions
), gaps AS (
    SELECT feed_type, feed_timestamp AS gap_start,
        lead(feed_timestamp) OVER (PARTITION BY feed_type ORDER BY feed_timestamp) AS gap_end
    FROM times
    QUALIFY gap_end - gap_start > 300
)
SELECT *, gap_end - gap_start AS gap_sec,
    (SELECT count(*) FROM times t
     WHERE t.feed_timestamp > gap_start AND t.feed_timestamp < gap_end) AS n_other_snapshots
FROM gaps
