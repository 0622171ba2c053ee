-- uses: feed_flatten
SELECT snapshot_id, entity_pos, update_pos, arrival_delay, departure_delay, is_on_time
FROM feed_flatten
