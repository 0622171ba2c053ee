-- Every entity of each distinct decoded poll, with its service date if that is a real one.
SELECT snapshot_id, observed_ts, header, entity_pos, item.trip_update AS trip_update,
       CASE WHEN regexp_full_match(item.trip_update.trip.start_date, '[0-9]{8}')
             AND item.trip_update.trip.start_date >= '0001'
            THEN try_strptime(item.trip_update.trip.start_date, '%Y%m%d')::DATE END AS service_date
FROM (
    SELECT snapshot_id, observed_ts, header,
           generate_subscripts(entity, 1)::INTEGER - 1 AS entity_pos, unnest(entity) AS item
    FROM (SELECT DISTINCT ON (snapshot_id) * FROM feed_messages)
    WHERE decode_error IS NULL
)
