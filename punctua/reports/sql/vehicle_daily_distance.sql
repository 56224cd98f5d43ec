WITH fixes AS (
    SELECT *, row_number() OVER (PARTITION BY service_date, vehicle_id ORDER BY feed_timestamp) AS n
    FROM (${clean_fixes})
), moves AS (
    SELECT b.service_date, b.vehicle_id, b.feed_timestamp - a.feed_timestamp AS seconds,
        ${metres_apart} AS metres, metres / seconds > 40 AS jump
    FROM fixes b LEFT JOIN fixes a
        ON a.service_date = b.service_date AND a.vehicle_id = b.vehicle_id AND a.n = b.n - 1
        AND b.feed_timestamp - a.feed_timestamp <= 300
)
SELECT service_date, vehicle_id, count(*) AS n_fixes, count(*) FILTER (jump) AS n_jumps,
    coalesce(sum(metres) FILTER (NOT jump), 0) AS distance_m,
    coalesce(sum(seconds) FILTER (NOT jump), 0)::BIGINT AS tracked_sec,
    distance_m / nullif(tracked_sec, 0) AS avg_speed_mps
FROM moves
GROUP BY service_date, vehicle_id
