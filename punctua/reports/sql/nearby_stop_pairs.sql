WITH stops AS (${stop_locations})
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b, a.latitude AS latitude_a, a.longitude AS longitude_a,
    b.latitude AS latitude_b, b.longitude AS longitude_b, ${metres_apart} AS distance_m
FROM stops a JOIN stops b ON a.stop_id < b.stop_id
WHERE distance_m <= 400
