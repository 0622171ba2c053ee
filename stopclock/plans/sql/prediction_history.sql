-- uses: poll_predictions
WITH marked AS (
    SELECT *, row_number() OVER visit = 1
              OR arrival_delay IS DISTINCT FROM lag(arrival_delay) OVER visit
              OR departure_delay IS DISTINCT FROM lag(departure_delay) OVER visit AS starts
    FROM poll_predictions
    WINDOW visit AS (
        PARTITION BY trip_id, stop_id, stop_sequence, service_date
        ORDER BY observed_at, snapshot_id)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (
        PARTITION BY trip_id, stop_id, stop_sequence, service_date
        ORDER BY observed_at, snapshot_id)::INTEGER AS version
    FROM marked
)
SELECT trip_id, stop_id, stop_sequence, service_date, version, arrival_delay, departure_delay,
       min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (
           PARTITION BY trip_id, stop_id, stop_sequence, service_date ORDER BY version) AS valid_to,
       count(*) AS polls
FROM numbered
GROUP BY trip_id, stop_id, stop_sequence, service_date, version, arrival_delay, departure_delay
