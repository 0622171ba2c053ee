-- uses: feed_flatten
SELECT snapshot_id, entity_pos, update_pos, arrival_delay, departure_delay,
       coalesce(arrival_delay, departure_delay) AS effective_delay
FROM feed_flatten
