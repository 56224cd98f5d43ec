SELECT * FROM (${landing_lines}) WHERE file_name GLOB 'trip_updates_*.json'
