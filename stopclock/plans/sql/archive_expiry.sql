SELECT archive_date, count(*) AS snapshots, sum(bytes)::BIGINT AS payload_bytes,
       DATE '2025-01-24' - archive_date > 90 AS expired,
       CASE WHEN expired THEN 0 ELSE snapshots END AS snapshots_left
FROM (
    SELECT DISTINCT snapshot_id, make_timestamp(epoch_us(observed_ts))::DATE AS archive_date,
           octet_length(payload) AS bytes
    FROM feed_snapshots WHERE payload IS NOT NULL
)
GROUP BY archive_date
