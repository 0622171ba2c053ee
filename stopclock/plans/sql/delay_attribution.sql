WITH known AS (
    SELECT *, coalesce(arrival_delay, departure_delay)::BIGINT AS arrives,
           coalesce(departure_delay, arrival_delay)::BIGINT AS leaves
    FROM stop_delay_events
    WHERE trip_id <> '' AND arrives IS NOT NULL
), steps AS (
    SELECT first_value(route_id) OVER run AS route_id, arrives, leaves,
           lag(leaves) OVER run AS left_before, lead(arrives) OVER run IS NULL AS is_last
    FROM known
    WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence, stop_id)
)
SELECT route_id,
       count(*) FILTER (is_last) AS runs,
       avg(leaves) FILTER (is_last) AS avg_finish_delay,
       avg(arrives) FILTER (left_before IS NULL) AS from_late_start,
       sum(leaves - arrives) / runs AS from_stops,
       coalesce(sum(arrives - left_before), 0) / runs AS from_running
FROM steps
GROUP BY route_id
