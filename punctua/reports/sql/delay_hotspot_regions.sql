WITH RECURSIVE usable AS (${usable_predictions}),
hot AS (
    SELECT * FROM (SELECT stop_id, avg((delay_sec > 300)::INT) AS pct_late FROM usable GROUP BY stop_id)
    JOIN (${stop_locations}) USING (stop_id)
    WHERE pct_late > (SELECT avg((delay_sec > 300)::INT) FROM usable)
), links AS MATERIALIZED (
    SELECT a.stop_id AS here, b.stop_id AS there FROM hot a JOIN hot b ON ${metres_apart} <= 600
), reach(stop_id, other) AS (
    SELECT here, there FROM links
    UNION
    SELECT stop_id, there FROM reach JOIN links ON here = other
)
SELECT stop_id, pct_late, min(other) AS region_id, count(*) AS region_size
FROM hot JOIN reach USING (stop_id)
GROUP BY stop_id, pct_late
