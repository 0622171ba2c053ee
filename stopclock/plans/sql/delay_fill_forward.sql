-- uses: timed_stops
SELECT trip_id, service_date, stop_sequence, stop_id,
       last_value(delay IGNORE NULLS) OVER run AS delay_seconds,
       CASE WHEN delay IS NOT NULL THEN 'reported'
            WHEN delay_seconds IS NOT NULL THEN 'carried' ELSE 'unknown' END AS origin,
       max(stop_sequence) FILTER (delay IS NOT NULL) OVER run AS source_sequence
FROM (
    SELECT *, coalesce(arrival_delay, departure_delay) AS delay
    FROM (SELECT DISTINCT trip_id, service_date FROM stop_delay_events)
    JOIN timed_stops USING (trip_id)
    LEFT JOIN stop_delay_events USING (trip_id, service_date, stop_sequence, stop_id)
)
WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence)
