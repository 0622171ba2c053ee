-- uses: feed_flatten
SELECT snapshot_id, entity_pos, update_pos,
       arrival_delay, departure_delay, predicted_arrival, predicted_departure
FROM feed_flatten
