-- uses: feed_flatten, stream_latest_state
SELECT latest.* EXCLUDE (snapshot_id),
       CASE WHEN stored.trip_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       incoming_rows, stored.arrival_delay AS old_arrival_delay
FROM stream_latest_state AS latest
JOIN (
    SELECT trip_id, stop_id, stop_sequence, service_date, count(*) AS incoming_rows
    FROM feed_flatten GROUP BY ALL
) USING (trip_id, stop_id, stop_sequence, service_date)
LEFT JOIN stop_delay_events AS stored USING (trip_id, stop_id, stop_sequence, service_date)
