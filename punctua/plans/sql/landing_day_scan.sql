WITH lines AS (${trip_update_lines}),
members AS (
    SELECT folder_date, file_name, line_no, m.key, m.value ->> '$' AS text,
        CASE WHEN m.type IN ('BIGINT', 'UBIGINT')
             THEN try_cast(m.value ->> '$' AS BIGINT) END AS whole
    FROM lines, json_each(record) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY folder_date, file_name, line_no, m.key)
)
SELECT folder_date, file_name, line_no, bool_or(record IS NOT NULL) AS readable,
    max(whole) FILTER (key = 'feed_timestamp') AS feed_timestamp,
    max(text) FILTER (key = 'trip_id') AS trip_id,
    max(text) FILTER (key = 'route_id') AS route_id,
    try_cast(max(whole) FILTER (key = 'direction_id') AS INT) AS direction_id,
    max(text) FILTER (key = 'vehicle_id') AS vehicle_id,
    max(text) FILTER (key = 'stop_id') AS stop_id,
    try_cast(max(whole) FILTER (key = 'stop_sequence') AS INT) AS stop_sequence,
    try_cast(max(whole) FILTER (key = 'arrival_delay') AS INT) AS arrival_delay,
    try_cast(max(whole) FILTER (key = 'departure_delay') AS INT) AS departure_delay
FROM lines LEFT JOIN members USING (folder_date, file_name, line_no)
GROUP BY folder_date, file_name, line_no
