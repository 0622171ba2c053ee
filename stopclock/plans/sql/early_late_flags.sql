SELECT trip_id, stop_id, stop_sequence, service_date, arrival_delay,
       arrival_delay < -60 AS is_early, arrival_delay > 300 AS is_late
FROM stop_delay_events
