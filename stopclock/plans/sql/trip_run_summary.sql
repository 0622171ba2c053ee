SELECT trip_id, service_date,
       first(route_id ORDER BY stop_sequence, stop_id) AS route_id,
       first(direction_id ORDER BY stop_sequence, stop_id) AS direction_id,
       first(vehicle_id ORDER BY stop_sequence, stop_id) AS vehicle_id,
       count(*) AS visits,
       count(*) FILTER (is_on_time) AS on_time_count,
       first(delay ORDER BY stop_sequence, stop_id) FILTER (delay IS NOT NULL) AS start_delay,
       last(delay ORDER BY stop_sequence, stop_id) FILTER (delay IS NOT NULL) AS end_delay,
       max(delay) AS max_delay,
       min(coalesce(predicted_arrival, predicted_departure)) AS start_time,
       max(coalesce(predicted_arrival, predicted_departure)) AS end_time
FROM (SELECT *, coalesce(arrival_delay, departure_delay) AS delay FROM stop_delay_events)
WHERE trip_id <> ''
GROUP BY trip_id, service_date
