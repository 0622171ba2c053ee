-- uses: sent_entities, valid_trips
SELECT snapshot_id, entity_pos, trip_id,
       coalesce(trip_update.vehicle.id, trip_update.vehicle.label) AS vehicle_id
FROM valid_trips JOIN sent_entities USING (snapshot_id, entity_pos)
