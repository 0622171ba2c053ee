SELECT service_date, route_id, hour_of_day,
       count(*) AS total_observations,
       count(*) FILTER (is_on_time) AS on_time_count,
       avg(arrival_delay) AS avg_delay_seconds,
       100 * on_time_count / total_observations AS on_time_percentage
FROM stop_delay_events
WHERE arrival_delay IS NOT NULL
GROUP BY service_date, route_id, hour_of_day
