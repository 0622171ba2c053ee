WITH entries(table_name, key, lacks_value) AS (
    SELECT 'stop_delay_events', [trip_id, stop_id, stop_sequence::VARCHAR, service_date::VARCHAR],
           observed_at IS NULL OR route_id IS NULL OR feed_timestamp IS NULL
               OR hour_of_day IS NULL OR day_of_week IS NULL
    FROM stop_delay_events
    UNION ALL SELECT 'poll_log', [poll_id::VARCHAR], polled_at IS NULL FROM poll_log
    UNION ALL SELECT 'routes_txt', [route_id], false FROM routes_txt
    UNION ALL SELECT 'stops_txt', [stop_id], false FROM stops_txt
    UNION ALL SELECT 'trips_txt', [trip_id], false FROM trips_txt
    UNION ALL SELECT 'stop_times_txt', [trip_id, stop_sequence], stop_id IS NULL FROM stop_times_txt
    UNION ALL SELECT 'calendar_txt', [service_id], false FROM calendar_txt
    UNION ALL SELECT 'calendar_dates_txt', [service_id, date], false FROM calendar_dates_txt
), numbered AS (
    SELECT *, list_count(key) = len(key) AS has_key,
           row_number() OVER (PARTITION BY table_name, key) AS copy
    FROM entries
)
SELECT table_name,
       count(copy) AS row_count,
       count(*) FILTER (lacks_value OR NOT has_key) AS null_rows,
       count(*) FILTER (has_key AND copy = 2) AS repeated_keys,
       count(*) FILTER (has_key AND copy > 1) AS surplus_rows,
       null_rows = 0 AND repeated_keys = 0 AS passes
FROM unnest(['stop_delay_events', 'poll_log', 'routes_txt', 'stops_txt', 'trips_txt',
             'stop_times_txt', 'calendar_txt', 'calendar_dates_txt']) AS names(table_name)
LEFT JOIN numbered USING (table_name)
GROUP BY table_name
