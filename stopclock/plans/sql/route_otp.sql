-- uses: route_range_slice
SELECT route_id,
       count(trip_id) AS total_observations,
       count(*) FILTER (is_on_time) AS on_time_count,
       coalesce(100 * on_time_count / nullif(total_observations, 0), 0) AS on_time_percentage,
       avg(arrival_delay) AS avg_delay_seconds,
       quantile_cont(arrival_delay, 0.5) AS median_delay_seconds,
       quantile_cont(arrival_delay, 0.95) AS p95_delay_seconds
FROM (SELECT route_id FROM stop_delay_events UNION SELECT 'no-such-route')
LEFT JOIN route_range_slice USING (route_id)
GROUP BY route_id
