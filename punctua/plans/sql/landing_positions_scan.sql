WITH lines AS (
    SELECT * FROM (${landing_lines}) WHERE file_name GLOB 'vehicle_positions_*.json'
), members AS (
    SELECT folder_date, file_name, line_no, m.key, m.value ->> '$' AS text,
        CASE WHEN m.type IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS whole,
        CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN text::DOUBLE END AS number
    FROM lines, json_each(record) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY folder_date, file_name, line_no, m.key)
)
SELECT folder_date, file_name, line_no, bool_or(record IS NOT NULL) AS readable,
    max(whole) FILTER (key = 'feed_timestamp') AS feed_timestamp,
    max(text) FILTER (key = 'vehicle_id') AS vehicle_id,
    max(text) FILTER (key = 'trip_id') AS trip_id,
    max(text) FILTER (key = 'route_id') AS route_id,
    max(number) FILTER (key = 'latitude') AS latitude,
    max(number) FILTER (key = 'longitude') AS longitude,
    try_cast(max(whole) FILTER (key = 'current_status') AS INT) AS current_status,
    max(text) FILTER (key = 'stop_id') AS stop_id
FROM lines LEFT JOIN members USING (folder_date, file_name, line_no)
GROUP BY folder_date, file_name, line_no
