-- uses: stream_latest_state
SELECT *,
       hour(coalesce(predicted_arrival, observed_at))::TINYINT AS hour_of_day,
       (isodow(observed_at) - 1)::TINYINT AS day_of_week
FROM (
    SELECT trip_id, stop_id, stop_sequence, service_date, snapshot_id,
           timezone('Europe/London', timezone('UTC', observed_at)) AS observed_at,
           timezone('Europe/London', timezone('UTC', predicted_arrival)) AS predicted_arrival,
           timezone('Europe/London', timezone('UTC', predicted_departure)) AS predicted_departure,
           timezone('Europe/London', timezone('UTC', feed_timestamp)) AS feed_timestamp
    FROM stream_latest_state
)
