WITH used(table_name, column_name, missing_id) AS (
    SELECT 'stop_delay_events', 'route_id', route_id FROM stop_delay_events
    UNION ALL SELECT 'stop_delay_events', 'trip_id', trip_id FROM stop_delay_events
    UNION ALL SELECT 'stop_delay_events', 'stop_id', stop_id FROM stop_delay_events
    UNION ALL SELECT 'trips_txt', 'route_id', route_id FROM trips_txt
    UNION ALL SELECT 'trips_txt', 'service_id', service_id FROM trips_txt
    UNION ALL SELECT 'stop_times_txt', 'trip_id', trip_id FROM stop_times_txt
    UNION ALL SELECT 'stop_times_txt', 'stop_id', stop_id FROM stop_times_txt
), defined(column_name, missing_id) AS (
    SELECT 'route_id', route_id FROM routes_txt
    UNION SELECT 'trip_id', trip_id FROM trips_txt
    UNION SELECT 'stop_id', stop_id FROM stops_txt
    UNION SELECT 'service_id', service_id FROM calendar_txt
    UNION SELECT 'service_id', service_id FROM calendar_dates_txt
)
SELECT *, count(*) AS row_count
FROM used ANTI JOIN defined USING (column_name, missing_id)
WHERE missing_id <> ''
GROUP BY ALL
