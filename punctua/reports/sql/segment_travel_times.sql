WITH runs AS (
    SELECT stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id,
        lead(arrived) OVER w - departed AS run_sec
    FROM (${trip_halts}) WINDOW w AS (PARTITION BY service_date, trip_id ORDER BY arrived, stop_id)
)
SELECT from_stop_id, to_stop_id, count(*) AS n_runs, avg(run_sec) AS avg_run_sec,
    list(run_sec ORDER BY run_sec)[(count(*) + 1) // 2] AS median_run_sec,
    list(run_sec ORDER BY run_sec)[(9 * count(*) + 9) // 10] AS p90_run_sec
FROM runs
WHERE run_sec BETWEEN 1 AND 1800
GROUP BY from_stop_id, to_stop_id
