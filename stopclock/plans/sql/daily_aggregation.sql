SELECT DATE '2024-10-23' AS date,
       count(DISTINCT route_id) AS daily_route_summaries,
       count(DISTINCT (route_id, hour_of_day)) AS hourly_route_summaries
FROM stop_delay_events
WHERE service_date = DATE '2024-10-23' AND arrival_delay IS NOT NULL
