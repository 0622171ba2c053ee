SELECT service_date, route_id,
       count(*) AS total_observations,
       count(*) FILTER (is_on_time) AS on_time_count,
       count(*) FILTER (arrival_delay < -60) AS early_count,
       count(*) FILTER (arrival_delay > 300) AS late_count,
       avg(arrival_delay) AS avg_delay_seconds,
       quantile_cont(arrival_delay, 0.5) AS median_delay_seconds,
       quantile_cont(arrival_delay, 0.95) AS p95_delay_seconds,
       max(arrival_delay) AS max_delay_seconds,
       min(arrival_delay) AS min_delay_seconds,
       100 * on_time_count / total_observations AS on_time_percentage,
       count(DISTINCT trip_id) AS unique_trips,
       count(DISTINCT vehicle_id) AS unique_vehicles,
       count(DISTINCT stop_id) AS unique_stops
FROM stop_delay_events
WHERE arrival_delay IS NOT NULL
GROUP BY service_date, route_id
