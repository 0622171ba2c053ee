-- uses: load_trips, timed_stops
SELECT route_id, min(trip_id) AS first_trip_id, len(stops)::INTEGER AS stop_count,
       stops[1] AS first_stop_id, stops[-1] AS last_stop_id, count(*) AS trips,
       coalesce(sum(visits), 0)::BIGINT AS total_observations,
       100 * sum(on_time) / sum(visits) AS on_time_percentage
FROM load_trips
JOIN (
    SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS stops FROM timed_stops GROUP BY trip_id
) USING (trip_id)
LEFT JOIN (
    SELECT trip_id, count(*) AS visits, count(*) FILTER (is_on_time) AS on_time
    FROM stop_delay_events WHERE arrival_delay IS NOT NULL GROUP BY trip_id
) USING (trip_id)
WHERE problem IS NULL AND route_id IS NOT NULL
GROUP BY route_id, stops
