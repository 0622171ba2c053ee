SELECT * FROM stop_delay_events WHERE service_date BETWEEN DATE '2024-09-30' AND DATE '2024-10-20'
