WITH RECURSIVE listed AS (
    SELECT DISTINCT trip_id, stop_id FROM trip_updates WHERE trip_id <> '' AND stop_id <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.stop_id AS a, b.stop_id AS b FROM listed a JOIN listed b USING (trip_id)
), reach(stop_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT stop_id, b FROM reach JOIN links ON a = other
)
SELECT stop_id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY stop_id
