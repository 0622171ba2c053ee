-- uses: feed_flatten
SELECT snapshot_id, entity_pos, update_pos, trip_id, stop_id, stop_sequence, service_date
FROM feed_flatten
