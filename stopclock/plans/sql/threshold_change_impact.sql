SELECT service_date, route_id,
       count(*) AS total_observations,
       count(*) FILTER (is_on_time) AS stored_on_time_count,
       count(*) FILTER (arrival_delay < -30) AS early_count,
       count(*) FILTER (arrival_delay > 180) AS late_count,
       total_observations - early_count - late_count AS restated_on_time_count,
       100 * stored_on_time_count / total_observations AS stored_percentage,
       100 * restated_on_time_count / total_observations AS restated_percentage
FROM stop_delay_events
WHERE arrival_delay IS NOT NULL
GROUP BY service_date, route_id
