-- uses: planned_arrivals
SELECT trip_id, stop_id, stop_sequence, service_date, route_id,
       lag(trip_id) OVER line AS leader_trip_id,
       date_diff('second', lag(planned) OVER line, planned) AS planned_gap_seconds,
       date_diff('second', lag(predicted_arrival) OVER line, predicted_arrival)
           AS actual_gap_seconds,
       actual_gap_seconds < 0 AS overtook
FROM planned_arrivals
WHERE trip_id <> ''
WINDOW line AS (
    PARTITION BY service_date, route_id, direction_id, stop_id
    ORDER BY planned, trip_id, stop_sequence)
QUALIFY leader_trip_id <> trip_id AND planned_gap_seconds BETWEEN 1 AND 1800
    AND 4 * actual_gap_seconds < planned_gap_seconds
