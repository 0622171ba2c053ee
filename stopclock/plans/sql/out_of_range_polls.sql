-- The decoded polls that hold a value which doesn't fit the fact table.
-- uses: sent_stop_updates
SELECT snapshot_id FROM feed_messages
WHERE decode_error IS NULL AND header.timestamp NOT BETWEEN -62135596800 AND 253402300799
UNION
SELECT snapshot_id FROM sent_stop_updates
WHERE stop.stop_id <> '' AND stop.stop_sequence IS NOT NULL
  AND (stop.arrival.time NOT BETWEEN -62135596800 AND 253402300799
       OR stop.departure.time NOT BETWEEN -62135596800 AND 253402300799
       OR trip.direction_id NOT BETWEEN -128 AND 127
       OR stop.stop_sequence NOT BETWEEN -2147483648 AND 2147483647)
