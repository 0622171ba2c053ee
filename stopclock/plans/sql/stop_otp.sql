-- uses: load_stops
SELECT stop_id, service_date, stop_name, stop_lat, stop_lon,
       count(*) AS total_observations,
       count(*) FILTER (is_on_time) AS on_time_count,
       avg(arrival_delay) AS avg_delay_seconds,
       100 * on_time_count / total_observations AS on_time_percentage,
       quantile_cont(arrival_delay, 0.95) AS p95_delay_seconds,
       count(DISTINCT route_id) AS unique_routes
FROM stop_delay_events LEFT JOIN (FROM load_stops WHERE problem IS NULL) USING (stop_id)
WHERE arrival_delay IS NOT NULL
GROUP BY stop_id, service_date, stop_name, stop_lat, stop_lon
