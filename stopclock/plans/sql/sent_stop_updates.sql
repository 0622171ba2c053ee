-- Every stop update of the trips that name a route and a real service date.
-- uses: sent_entities
SELECT snapshot_id, observed_ts, header, entity_pos, service_date,
       trip_update.trip AS trip, trip_update.vehicle AS vehicle,
       generate_subscripts(trip_update.stop_time_update, 1)::INTEGER - 1 AS update_pos,
       unnest(trip_update.stop_time_update) AS stop
FROM sent_entities
WHERE service_date IS NOT NULL AND trip_update.trip.route_id <> ''
