-- uses: timed_stops
SELECT service_date, route_id,
       count(*) AS matched,
       count(*) FILTER (arrival_delay IS NULL) AS delay_missing,
       count(*) FILTER (abs(arrival_delay - derived) > 30) AS disagreeing,
       count(*) FILTER (derived BETWEEN -60 AND 300) AS derived_on_time_count,
       avg(derived) AS avg_derived_delay
FROM (
    SELECT *, date_diff('second', service_date::TIMESTAMP, predicted_arrival) - arrives AS derived
    FROM stop_delay_events JOIN timed_stops USING (trip_id, stop_sequence, stop_id)
)
WHERE derived IS NOT NULL
GROUP BY service_date, route_id
