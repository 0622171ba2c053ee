SELECT * FROM stop_delay_events WHERE service_date = DATE '2024-10-23' AND arrival_delay IS NOT NULL
