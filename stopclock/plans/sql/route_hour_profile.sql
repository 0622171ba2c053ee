SELECT route_id, day_of_week, hour_of_day,
       count(*) AS total_observations,
       count(*) FILTER (is_on_time) AS on_time_count,
       avg(arrival_delay) AS avg_delay_seconds,
       100 * on_time_count / total_observations AS on_time_percentage,
       quantile_cont(arrival_delay, 0.5) AS median_delay_seconds,
       quantile_cont(arrival_delay, 0.95) AS p95_delay_seconds,
       count(DISTINCT service_date) AS service_days
FROM stop_delay_events
WHERE arrival_delay IS NOT NULL
GROUP BY route_id, day_of_week, hour_of_day
