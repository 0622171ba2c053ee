-- uses: sent_entities, trip_update_entities
SELECT snapshot_id, entity_pos, start_date, service_date
FROM trip_update_entities JOIN sent_entities USING (snapshot_id, entity_pos)
