-- uses: feed_flatten
WITH known AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, observed_at - INTERVAL 1 MICROSECOND)
              + INTERVAL 15 MINUTE AS board_time
    FROM feed_flatten
    QUALIFY row_number() OVER (
        PARTITION BY board_time, trip_id, stop_id, stop_sequence, service_date
        ORDER BY observed_at DESC, snapshot_id DESC, entity_pos DESC, update_pos DESC) = 1
)
SELECT board_time, stop_id,
       row_number() OVER (
           PARTITION BY board_time, stop_id
           ORDER BY predicted_arrival, trip_id, service_date, stop_sequence
       )::INTEGER AS board_position,
       trip_id, service_date, stop_sequence, route_id, predicted_arrival, arrival_delay
FROM known
WHERE predicted_arrival >= board_time
QUALIFY board_position <= 3
