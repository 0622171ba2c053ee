-- The last prediction for each visit in each poll.
-- uses: feed_flatten
SELECT * FROM feed_flatten
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_id, stop_sequence, service_date, snapshot_id
    ORDER BY entity_pos DESC, update_pos DESC) = 1
