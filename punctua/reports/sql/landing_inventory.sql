WITH files AS (
    SELECT *,
        file_name GLOB 'trip_updates_*.json' AS of_trips,
        file_name GLOB 'vehicle_positions_*.json' AS of_vehicles,
        of_trips OR of_vehicles AS of_a_feed,
        try_cast(regexp_extract(file_name, '_(-?\d+)\.json$', 1) AS BIGINT) AS header_time,
        timezone('America/New_York', to_timestamp(header_time))::DATE AS header_date
    FROM landing_files
)
SELECT folder_date, marked_at IS NOT NULL AS is_complete,
    count(*) FILTER (of_trips) AS n_trip_updates_files,
    count(*) FILTER (of_vehicles) AS n_vehicle_positions_files,
    count(*) FILTER (NOT of_a_feed) AS n_other_files,
    count(*) FILTER (of_a_feed AND content = '') AS n_empty,
    count(*) FILTER (of_a_feed AND header_date <> folder_date) AS n_misfiled,
    count(*) FILTER (of_a_feed AND modified_at > marked_at) AS n_after_marker,
    coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes
FROM landing_folders LEFT JOIN files USING (folder_date)
GROUP BY folder_date, marked_at
