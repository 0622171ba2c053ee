-- uses: sent_entities, trip_update_entities
SELECT snapshot_id, entity_pos, coalesce(trip_id, '') AS trip_id, route_id,
       try_cast(direction_id AS TINYINT) AS direction_id, service_date
FROM trip_update_entities JOIN sent_entities USING (snapshot_id, entity_pos)
WHERE route_id <> '' AND service_date IS NOT NULL
