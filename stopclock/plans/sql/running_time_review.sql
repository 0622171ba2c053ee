-- uses: timed_stops
WITH ends AS (
    SELECT trip_id, min(stop_sequence) AS lowest, max(stop_sequence) AS highest
    FROM timed_stops GROUP BY trip_id HAVING lowest < highest
), matched AS (
    SELECT * FROM stop_delay_events JOIN timed_stops USING (trip_id, stop_sequence, stop_id)
), runs AS (
    SELECT a.route_id, a.leaves // 3600 AS start_hour, b.arrives - a.leaves AS scheduled,
           epoch(b.predicted_arrival - a.predicted_departure) AS observed
    FROM ends
    JOIN matched AS a ON a.trip_id = ends.trip_id AND a.stop_sequence = lowest
    JOIN matched AS b
      ON b.trip_id = ends.trip_id AND b.stop_sequence = highest AND b.service_date = a.service_date
)
SELECT route_id, start_hour,
       count(*) AS runs,
       count(*) FILTER (observed - scheduled > 300) AS overruns,
       avg(scheduled) AS avg_scheduled_seconds,
       quantile_cont(observed, 0.5) AS median_observed_seconds,
       quantile_cont(observed, 0.95) AS p95_observed_seconds
FROM runs
WHERE scheduled IS NOT NULL AND observed > 0
GROUP BY route_id, start_hour
