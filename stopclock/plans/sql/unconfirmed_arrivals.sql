SELECT service_date, route_id,
       count(*) FILTER (is_confirmed) AS confirmed_observations,
       100 * avg(on_time) FILTER (is_confirmed) AS confirmed_on_time_percentage,
       count(*) FILTER (NOT is_confirmed) AS forecast_observations,
       100 * avg(on_time) FILTER (NOT is_confirmed) AS forecast_on_time_percentage
FROM (
    SELECT *, predicted_arrival <= observed_at + INTERVAL 120 SECOND AS is_confirmed,
           (is_on_time IS TRUE)::INTEGER AS on_time
    FROM stop_delay_events
)
WHERE arrival_delay IS NOT NULL AND predicted_arrival IS NOT NULL
GROUP BY service_date, route_id
