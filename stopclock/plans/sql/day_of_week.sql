-- uses: feed_flatten
SELECT snapshot_id, entity_pos, update_pos, observed_at, service_date, day_of_week
FROM feed_flatten
