-- uses: sent_entities, out_of_range_polls
SELECT snapshot_id, entity_pos, unnest(trip_update.trip),
       coalesce(len(trip_update.stop_time_update), 0)::INTEGER AS stop_updates
FROM sent_entities ANTI JOIN out_of_range_polls USING (snapshot_id)
WHERE trip_update IS NOT NULL
