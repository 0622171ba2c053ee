-- uses: feed_flatten
SELECT * EXCLUDE (snapshot_id, entity_pos, update_pos) FROM feed_flatten
