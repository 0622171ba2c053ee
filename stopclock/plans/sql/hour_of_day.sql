-- uses: feed_flatten
SELECT snapshot_id, entity_pos, update_pos, observed_at, predicted_arrival, hour_of_day
FROM feed_flatten
