-- uses: load_routes
SELECT service_date,
       CASE grouping(route_type, route_id, direction_id)
           WHEN 7 THEN 'network' WHEN 3 THEN 'mode' WHEN 1 THEN 'route' ELSE 'direction'
       END AS level,
       route_type, route_id, direction_id,
       count(*) AS total_observations,
       count(*) FILTER (is_on_time) AS on_time_count,
       avg(arrival_delay) AS avg_delay_seconds,
       100 * on_time_count / total_observations AS on_time_percentage,
       count(DISTINCT vehicle_id) AS unique_vehicles
FROM stop_delay_events LEFT JOIN (FROM load_routes WHERE problem IS NULL) USING (route_id)
WHERE arrival_delay IS NOT NULL
GROUP BY service_date, ROLLUP (route_type, route_id, direction_id)
