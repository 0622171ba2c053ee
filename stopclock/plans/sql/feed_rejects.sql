-- uses: sent_entities, sent_stop_updates, out_of_range_polls
SELECT * FROM (
    SELECT DISTINCT snapshot_id, -1 AS entity_pos, -1 AS update_pos, 'decode_error' AS reason,
           NULL::VARCHAR AS trip_id
    FROM feed_messages WHERE decode_error IS NOT NULL
    UNION ALL
    SELECT snapshot_id, -1, -1, 'out_of_range', NULL FROM out_of_range_polls
    UNION ALL
    SELECT snapshot_id, entity_pos, -1,
           CASE WHEN trip_update IS NULL THEN 'no_trip_update'
                WHEN service_date IS NULL THEN 'bad_service_date'
                WHEN coalesce(trip_update.trip.route_id, '') = '' THEN 'no_route' END,
           trip_update.trip.trip_id
    FROM sent_entities ANTI JOIN out_of_range_polls USING (snapshot_id)
    UNION ALL
    SELECT snapshot_id, entity_pos, update_pos,
           CASE WHEN coalesce(stop.stop_id, '') = '' THEN 'no_stop_id'
                WHEN stop.stop_sequence IS NULL THEN 'no_stop_sequence' END,
           trip.trip_id
    FROM sent_stop_updates ANTI JOIN out_of_range_polls USING (snapshot_id)
)
WHERE reason IS NOT NULL
