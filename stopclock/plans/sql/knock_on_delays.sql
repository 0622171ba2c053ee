-- uses: trip_run_summary
WITH RECURSIVE linked AS (
    SELECT trip_id, service_date, vehicle_id,
           lag(trip_id) OVER duty AS previous_trip_id,
           date_diff('second', lag(end_time) OVER duty, start_time) AS layover_seconds,
           coalesce(lag(end_delay) OVER duty > 300 AND start_delay > 60
                    AND layover_seconds BETWEEN 0 AND 900, false) AS knock_on
    FROM trip_run_summary
    WHERE vehicle_id <> '' AND start_time IS NOT NULL
    WINDOW duty AS (PARTITION BY vehicle_id, service_date ORDER BY start_time, trip_id)
), chains AS (
    SELECT *, trip_id AS root_trip_id, 0 AS chain_depth FROM linked WHERE NOT knock_on
    UNION ALL
    SELECT linked.*, root_trip_id, chain_depth + 1
    FROM linked
    JOIN chains
      ON chains.trip_id = linked.previous_trip_id AND chains.service_date = linked.service_date
    WHERE linked.knock_on
)
SELECT * FROM chains
