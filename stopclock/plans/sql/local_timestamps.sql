-- uses: feed_flatten
SELECT snapshot_id, entity_pos, update_pos,
       timezone('Europe/London', timezone('UTC', observed_at)) AS observed_at,
       timezone('Europe/London', timezone('UTC', predicted_arrival)) AS predicted_arrival,
       timezone('Europe/London', timezone('UTC', predicted_departure)) AS predicted_departure,
       timezone('Europe/London', timezone('UTC', feed_timestamp)) AS feed_timestamp
FROM feed_flatten
