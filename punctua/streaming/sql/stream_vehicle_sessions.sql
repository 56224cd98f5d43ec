WITH gaps AS (
    SELECT *, feed_timestamp - lag(feed_timestamp) OVER (
        PARTITION BY vehicle_id ORDER BY feed_timestamp) AS gap
    FROM vehicle_positions WHERE vehicle_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (
        PARTITION BY vehicle_id ORDER BY feed_timestamp) AS session_no
    FROM gaps
)
SELECT vehicle_id, min(feed_timestamp) AS first_seen, max(feed_timestamp) AS last_seen,
    count(*) AS n_reports, count(*) FILTER (current_status = 1) AS n_stopped
FROM numbered
GROUP BY vehicle_id, session_no
