-- Each visit of a run but the first, with the visit before it.
SELECT *,
       lag(stop_id) OVER run AS from_stop_id,
       lag(coalesce(arrival_delay, departure_delay)) OVER run AS from_delay,
       lag(predicted_arrival) OVER run AS from_arrival,
       lag(predicted_departure) OVER run AS from_departure
FROM stop_delay_events
WHERE trip_id <> ''
WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence, stop_id)
QUALIFY from_stop_id IS NOT NULL
