-- uses: planned_arrivals
WITH departures AS (
    SELECT *, predicted_departure - to_seconds(departure_delay) AS planned FROM stop_delay_events
), connections AS (
    SELECT stop_id, a.route_id AS from_route_id, d.route_id AS to_route_id,
           d.predicted_departure >= a.predicted_arrival + INTERVAL 60 SECOND AS is_held
    FROM planned_arrivals AS a JOIN departures AS d USING (stop_id, service_date)
    WHERE a.route_id <> d.route_id AND epoch(d.planned - a.planned) BETWEEN 120 AND 900
    QUALIFY row_number() OVER (
        PARTITION BY a.trip_id, stop_id, a.stop_sequence, service_date, d.route_id
        ORDER BY d.planned, d.predicted_departure) = 1
)
SELECT stop_id, from_route_id, to_route_id, count(*) AS connections,
       count(*) FILTER (is_held) AS held, 100 * held / count(*) AS held_percentage
FROM connections
GROUP BY stop_id, from_route_id, to_route_id
