-- uses: feed_flatten
SELECT * EXCLUDE (snapshot_id, entity_pos, update_pos), snapshot_id
FROM feed_flatten
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_id, stop_sequence, service_date
    ORDER BY observed_at DESC, snapshot_id DESC, entity_pos DESC, update_pos DESC) = 1
