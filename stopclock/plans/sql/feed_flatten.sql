-- uses: sent_stop_updates, out_of_range_polls
SELECT snapshot_id, entity_pos, update_pos,
       make_timestamp(epoch_us(observed_ts)) AS observed_at,
       coalesce(trip.trip_id, '') AS trip_id,
       stop.stop_id AS stop_id,
       try_cast(stop.stop_sequence AS INTEGER) AS stop_sequence,
       service_date,
       trip.route_id AS route_id,
       try_cast(trip.direction_id AS TINYINT) AS direction_id,
       coalesce(vehicle.id, vehicle.label) AS vehicle_id,
       stop.arrival.delay AS arrival_delay,
       stop.departure.delay AS departure_delay,
       try(make_timestamp(stop.arrival.time * 1000000)) AS predicted_arrival,
       try(make_timestamp(stop.departure.time * 1000000)) AS predicted_departure,
       try(make_timestamp(coalesce(header.timestamp, 0) * 1000000)) AS feed_timestamp,
       hour(coalesce(predicted_arrival, observed_at))::TINYINT AS hour_of_day,
       (isodow(observed_at) - 1)::TINYINT AS day_of_week,
       coalesce(arrival_delay, departure_delay) BETWEEN -60 AND 300 AS is_on_time
FROM sent_stop_updates ANTI JOIN out_of_range_polls USING (snapshot_id)
WHERE stop.stop_id <> '' AND stop.stop_sequence IS NOT NULL
